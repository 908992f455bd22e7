import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import length

from cardwarden.llm import jobs
from cardwarden.llm.domains import MAX_DOMAINS, fit_domain_model
from cardwarden.llm.mixing import Mixture, resample_corpus, mixing_rates
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_corpus,
    preserves_conflicting_columns,
    generate_text,
    collect_sorted_rows,
    get_sample_dir,
    read_sample_rows,
)

DOMAIN_ALPHABETS = {"north": "abcdefgh", "south": "bcdefghi", "isles": "stuvwxyz"}


def generate_rows(start_id: int, n_rows: int, max_words: int) -> list[tuple]:
    rng = random.Random(start_id)
    domains = enumerate(
        rng.choices(list(DOMAIN_ALPHABETS), [6, 3, 1], k=n_rows), start_id
    )
    return [
        (
            doc_id,
            generate_text(doc_id, rng.randint(1, max_words), DOMAIN_ALPHABETS[domain]),
            domain,
        )
        for doc_id, domain in domains
    ]


def compute_expected_totals(rates: list, column: str = "rate") -> dict[str, float]:
    return {
        domain: sum(
            row[column] * row.n_tokens * row.posteriors[domain] for row in rates
        )
        for domain in DOMAIN_ALPHABETS
    }


@pytest.fixture(scope="module")
def model(spark):
    return jobs.train_language_classifier(
        make_corpus(spark, generate_rows(10_000, 900, 12))
    )


@pytest.fixture(scope="module")
def docs(spark):
    return make_corpus(spark, generate_rows(0, 1500, 12), clashing=True)


def test_targets_follow_weights_and_are_capped_by_scarcest_domain():
    domains = ["a", "b", "c"]
    available_tokens = np.array([700.0, 100.0, 200.0])
    assert Mixture({"a": 1, "b": 1, "absent": 5}).targets(
        domains, available_tokens
    ) == pytest.approx([400, 400, 200])
    assert Mixture({"a": 1, "b": 1}, max_rate=1).targets(
        domains, available_tokens
    ) == pytest.approx([100, 100, 50])
    assert Mixture({"a": 1, "b": 0, "c": 3}, tokens=40).targets(
        domains, available_tokens
    ) == pytest.approx([10, 0, 30])
    with pytest.raises(ValueError):
        Mixture({"a": -1})


@pytest.mark.parametrize("weights", [(1, 1, 1), (1, 6, 3)])
def test_expected_totals_meet_targets_with_soft_membership(docs, model, weights):
    mixture = Mixture(dict(zip(DOMAIN_ALPHABETS, weights)), max_rate=3, tokens=30_000)
    rates = mixing_rates(docs, model, length("text"), mixture).collect()
    targets = {
        domain: 30_000 * weight / sum(weights)
        for domain, weight in mixture.weights.items()
    }
    assert compute_expected_totals(rates) == pytest.approx(targets, abs=3.01)
    assert compute_expected_totals(rates, "copies") == pytest.approx(targets, abs=1200)
    assert all(0 <= row.rate <= 3 and abs(row.copies - row.rate) < 1 for row in rates)
    assert sum(0.1 < row.posteriors["south"] < 0.9 for row in rates) > 20
    true_domains = {row[0]: row[2] for row in generate_rows(0, 1500, 12)}
    assert np.mean([row.domain == true_domains[row.doc_id] for row in rates]) > 0.8


def test_infeasible_targets_cap_rates_and_log_warning(docs, model, caplog):
    mixture = Mixture(
        dict.fromkeys(DOMAIN_ALPHABETS, 1), max_rate=1, tokens=30_000, max_steps=4
    )
    rates = mixing_rates(docs, model, length("text"), mixture).collect()
    assert {row.rate for row in rates if row.posteriors["isles"] > 0.99} == {
        1
    } and "misses its targets" in caplog.text


def test_resampling_follows_rates_regardless_of_partitioning(docs, model):
    mixture = Mixture(dict.fromkeys(DOMAIN_ALPHABETS, 1))
    copies = Counter(
        dict(
            collect_sorted_rows(
                mixing_rates(docs, model, length("text"), mixture), "doc_id", "copies"
            )
        )
    )
    resampled_df = resample_corpus(docs.repartition(5), model, length("text"), mixture)
    assert Counter(row.doc_id for row in resampled_df.collect()) == copies and {
        0,
        1,
        3,
    } <= set(copies.values())
    assert resampled_df.columns == docs.columns and preserves_conflicting_columns(
        resampled_df
    )


@pytest.mark.parametrize(
    "rows", [EDGE_CASE_ROWS, [], [(1, None), (2, "")], [(1, "no label")]], ids=range(4)
)
def test_assigns_rate_to_every_row_in_edge_case_corpora(spark, rows):
    docs = make_corpus(spark, rows, clashing=True)
    rates = mixing_rates(
        docs,
        jobs.train_language_classifier(docs),
        length("text"),
        Mixture({"en": 1, "de": 1}),
    ).collect()
    assert len(rates) == len(rows) and all(0 <= row.rate <= 4 for row in rates)
    assert len({(row.document, row.rate, row.copies) for row in rates}) == len(
        {row[:2] for row in rows}
    )
    assert rows is EDGE_CASE_ROWS or all(row.copies == 1 for row in rates)


def test_labels_beyond_max_domains_are_grouped_as_other(spark):
    labelled_df = spark.range(300).selectExpr("string(id) AS text", "id AS domain")
    assert (
        len(domains := fit_domain_model(labelled_df).domains) == MAX_DOMAINS
        and "other" in domains
    )


def test_job_meets_target_language_shares_on_sample_data(spark):
    lang_by_doc_id = {
        doc["doc_id"]: doc["lang"] for doc in read_sample_rows("documents")
    }
    token_totals = Counter()
    for row in jobs.language_mixture(spark, get_sample_dir()).collect():
        token_totals[lang_by_doc_id.pop(row.doc_id)] += row.rate * row.n_tokens
    assert not lang_by_doc_id
    shares = {
        lang: tokens / token_totals.total() for lang, tokens in token_totals.items()
    }
    assert shares == pytest.approx(jobs.LANGUAGE_WEIGHTS, abs=0.01)
