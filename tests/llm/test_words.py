import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from cardwarden.llm.tasks import iter_text_chunks
from cardwarden.llm.words import TokenizedTexts
from tests.llm.support import split_words

TEXT_FRAGMENTS = st.sampled_from(
    ["a", "b", "é", "\x00", "\x1c", " ", "\n", "\t", "y" * 7, "z" * 31]
)
TEXTS = st.lists(
    st.none() | st.lists(TEXT_FRAGMENTS, max_size=25).map("".join), max_size=6
)


@given(TEXTS)
def test_tokenization_matches_whitespace_split(texts):
    tokenized = TokenizedTexts(pa.array(["sliced away", *texts], pa.string())[1:])
    tokens = [
        tokenized.data[start:end].tobytes().decode()
        for start, end in zip(tokenized.starts, tokenized.ends)
    ]
    assert [
        tokens[start:end] for start, end in zip(tokenized.bounds, tokenized.bounds[1:])
    ] == list(map(split_words, texts))


@given(TEXTS, st.integers(1, 3))
def test_ngram_hashes_are_equal_iff_words_are_equal(texts, window_size):
    tokenized = TokenizedTexts(pa.array(texts, pa.string()))
    hashes = tokenized.run_hashes(
        tokenized.windows(window_size)[1], window_size
    ).tolist()
    ngrams = [
        tuple(words[i : i + window_size])
        for words in map(split_words, texts)
        for i in range(len(words) - window_size + 1)
    ]
    assert (
        len(set(zip(ngrams, hashes, strict=True)))
        == len(set(ngrams))
        == len(set(hashes))
    )


@given(TEXTS, st.integers(1, 2000))
def test_chunks_contain_each_text_exactly_once(texts, chunk_size):
    assert [
        text
        for row_slice in iter_text_chunks(pa.array(texts, pa.string()), chunk_size)
        for text in texts[row_slice]
    ] == texts
