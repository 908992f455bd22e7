"""Incremental refresh: recompute only the part of a stored result that new transactions can affect."""

import math
from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame

from cardwarden.functions.sql import is_in, over
from cardwarden.functions.times import DAY, day_of, add_seconds
from cardwarden.operators.lookup import lookup_join
from cardwarden.schemas import Field
from cardwarden.scratch import spill
from cardwarden.warehouse.tables import Table

EVENT_DAY = Field("event_day", "date", generated=day_of("event_dt"))


class RefreshScope:
    """The (key, day) pairs for which new transactions can add or retract a hit.

    Applies to any rule whose hits depend only on transactions with the same key within `window_seconds` of
    `event_dt`. Days enable partition pruning; keys prevent one late row from forcing a recompute of the whole day.
    """

    def __init__(self, new_transactions: DataFrame, key: str, window_seconds: int):
        self.key = key
        self._margin = math.ceil(window_seconds / DAY)
        first_day, last_day = (
            day_of(add_seconds("transaction_date", offset))
            for offset in (-window_seconds, window_seconds)
        )
        self._first_reached = f"unix_date({first_day})"
        self._reached = (
            f"explode(sequence({self._first_reached}, unix_date({last_day}))) AS _day"
        )
        self._cells = spill(new_transactions.selectExpr(key, self._reached).distinct())
        self._day_numbers = [
            row[0] for row in self._cells.select("_day").distinct().collect()
        ]
        self.days = _epoch_days_to_dates(self._day_numbers)

    @property
    def context_days(self) -> str:
        """A SQL predicate on `transaction_day` that selects the partitions needed by `context`."""
        offsets = range(-self._margin, self._margin + 1)
        return is_in(
            "transaction_day",
            _epoch_days_to_dates(
                {day + offset for day in self._day_numbers for offset in offsets}
            ),
        )

    def context(self, transactions: DataFrame) -> DataFrame:
        """Return the existing and new transactions needed to recompute the hits in scope."""
        context_days_expr = (
            f"explode(sequence(_day - {self._margin}, _day + {self._margin})) AS _day"
        )
        key_days = self._cells.selectExpr(self.key, context_days_expr)
        return self._match(
            transactions.filter(self.context_days),
            "transaction_day",
            key_days,
            "left_semi",
        )

    def held_context(
        self, transactions: DataFrame, cardholders: DataFrame
    ) -> DataFrame:
        """Return transactions whose window overlaps a day in scope, with the key joined from `cardholders` on `card_num`.

        The scope is mapped to cards first, so out-of-scope transactions are not shuffled to look up their key.
        """
        key_days = self._cells.selectExpr(
            "*", f"lag(_day) {over([self.key], ['_day'])} AS _day_before"
        )
        card_days = lookup_join(
            cardholders.select("card_num", self.key), key_days, [self.key]
        )
        exploded = transactions.filter(self.context_days).selectExpr("*", self._reached)
        matches = lookup_join(exploded, card_days, ["card_num", "_day"], sparse=True)
        # Deduplicate transactions that match several days in scope by keeping only the first day.
        return matches.filter(
            f"coalesce(_day_before < {self._first_reached}, true)"
        ).drop("_day", "_day_before")

    def inside(self, df: DataFrame, time_column: str = "event_dt") -> DataFrame:
        """Return the rows whose key and day are in scope."""
        return self._match(df, day_of(time_column), self._cells, "left_semi")

    def stored(self, table: Table) -> DataFrame:
        """Read the stored hits for the days in scope, across all keys."""
        return (
            table.read().filter(is_in(EVENT_DAY.name, self.days)).drop(EVENT_DAY.name)
        )

    def replace(self, table: Table, hits: DataFrame) -> None:
        """Replace the stored hits in scope with the in-scope rows of `hits`. Other day partitions are left unchanged."""
        retained = self._match(
            self.stored(table), day_of("event_dt"), self._cells, "left_anti"
        )
        table.replace_partitions(
            retained.unionByName(self.inside(hits).select(*retained.columns)), self.days
        )

    def _match(
        self, df: DataFrame, day_expr: str, key_days: DataFrame, how: str
    ) -> DataFrame:
        return lookup_join(
            df.selectExpr("*", f"unix_date({day_expr}) AS _day"),
            key_days,
            [self.key, "_day"],
            how,
        ).drop("_day")


def _epoch_days_to_dates(epoch_days: Iterable[int]) -> list[date]:
    """Convert epoch days to sorted dates, dropping out-of-range values that windows around extreme timestamps can produce."""
    ordinals = (
        epoch_day + date(1970, 1, 1).toordinal() for epoch_day in sorted(epoch_days)
    )
    return [
        date.fromordinal(ordinal)
        for ordinal in ordinals
        if 1 <= ordinal <= date.max.toordinal()
    ]
