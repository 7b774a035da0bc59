"""Awards, notices and listings with cleaned columns for analysis: buyer, winner, value, day."""

from __future__ import annotations

import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from bidlake.functions.numbers import if_positive
from bidlake.functions.text import (
    empty_to_null,
    firm_names,
    normal_form,
    sole_firm_name,
)
from bidlake.functions.times import scrape_time, sound_day, sound_time, year_label
from bidlake.operators.joins import lookup_join
from bidlake.operators.reuse import with_pushdown_barrier
from bidlake.plans.conversion import convert_rows, filter_raw_rows
from bidlake.plans.specs import (
    AOC_DETAILS,
    AOC_TENDERS,
    BACKLOG,
    KEY,
    TENDER_DETAILS,
    TENDERS,
    YEAR_LABEL,
    TableSpec,
)
from bidlake.sources.locations import Location, PathLike
from bidlake.sources.scrape import Scrape
from bidlake.sources.tree import ConvertedTable


@dataclass(frozen=True)
class FactSpec:
    """A derived column, defined by a converted source column and a cleaning rule."""

    source: str
    rule: Callable[[Column], Column]

    @cached_property
    def value(self) -> Column:
        return self.rule(col(self.source))


# An empty tender ID is not a valid join key.
_TENDER = FactSpec("tender_id", empty_to_null)
_BUYER = FactSpec("organisation_name", normal_form)

AWARD_FACTS = {
    "tender": _TENDER,
    "buyer": _BUYER,
    "buyer_ref": FactSpec("tender_ref_no", normal_form),
    "value": FactSpec("contract_value", if_positive),
    "bids": FactSpec("num_bids_received", if_positive),
    "contract_day": FactSpec("contract_date", sound_day),
    "published_day": FactSpec("published_date", sound_day),
    "winners": FactSpec("selected_bidders", firm_names),
    "sole_winner": FactSpec("selected_bidders", sole_firm_name),
    "winner_address": FactSpec("selected_bidder_address", normal_form),
}

NOTICE_FACTS = {
    "tender": _TENDER,
    "buyer": _BUYER,
    "buyer_ref": FactSpec("tender_reference_number", normal_form),
    "sector": FactSpec("product_category", empty_to_null),
    "officer": FactSpec("contact_officer_name", normal_form),
    "published_at": FactSpec("epublished_date", sound_time),
    "published_day": FactSpec("epublished_date", sound_day),
    "bids_start_at": FactSpec("bid_submission_start_date", sound_time),
    "bids_end_at": FactSpec("bid_submission_end_date", sound_time),
    "bids_opened_at": FactSpec("bid_opening_date", sound_time),
}

TENDER_LISTING_FACTS = {
    "tender": _TENDER,
    "buyer": _BUYER,
    "title_key": FactSpec("title", normal_form),
    "published_day": FactSpec("e_published_date", sound_day),
    "closing_day": FactSpec("bid_submission_closing_date", sound_day),
    "listed_at": FactSpec("scraped_at", scrape_time),
}

AWARD_LISTING_FACTS = {
    "tender": _TENDER,
    "closing_day": FactSpec("closing_date", sound_day),
    "award_day": FactSpec("aoc_date", sound_day),
}


def _select_facts(
    reader: Callable[..., DataFrame],
    facts: Mapping[str, FactSpec],
    columns: Sequence[str],
) -> DataFrame:
    source_cols = dict.fromkeys(
        facts[name].source if name in facts else name for name in columns
    )
    select_exprs = [
        facts[name].value.alias(name) if name in facts else name for name in columns
    ]
    return with_pushdown_barrier(reader(*source_cols).select(*select_exprs))


@dataclass(frozen=True)
class Scope:
    """A filtered subset of a scrape or tree. Every analysis accepts one in place of a path.

    A record is in scope if its own state and year match the given filters; nulls never match.
    A notice has its own sector, while other records use the minimum sector across all notices for
    their tender. `allow_incomplete` permits trial output and partially converted tables.
    """

    folder: PathLike
    state: str | None = None
    first_year: int | None = None
    last_year: int | None = None
    sector: str | None = None
    sector_column: str = "product_category"
    allow_incomplete: bool = False

    @property
    def filters(self) -> list[tuple[str, Column]]:
        """The active state and year filters as (column name, predicate) pairs."""
        conditions = (
            (self.state, "state", operator.eq),
            (self.first_year, "year", operator.ge),
            (self.last_year, "year", operator.le),
        )
        return [
            (c, op(col(c), value)) for value, c, op in conditions if value is not None
        ]


Source = PathLike | Scope


class Records:
    """Reader for the valid records in a raw scrape or a converted tree.

    For a tree, only the required columns and year partitions are read. A scrape is converted on
    the fly. Methods accept the names of derived columns (see `FactSpec`) or converted columns.
    """

    def __init__(self, spark: SparkSession, source: Source):
        self._scope = source if isinstance(source, Scope) else Scope(source)
        self._folder = Location.of(spark, self._scope.folder)
        self._scrape = Scrape(spark, self._folder)

    @property
    def unfiltered(self) -> Records:
        """All records, ignoring scope filters, so report lookups can match out-of-scope rows."""
        full_scope = Scope(
            self._scope.folder, allow_incomplete=self._scope.allow_incomplete
        )
        return (
            self
            if full_scope == self._scope
            else Records(self._folder.spark, full_scope)
        )

    def is_stored(self, spec: TableSpec) -> bool:
        """Return whether the converted table exists."""
        return ConvertedTable.open(self._folder, spec).exists()

    def converted(self, spec: TableSpec, *columns: str) -> DataFrame:
        """Read the given converted columns, defaulting to all of them and the year label."""
        table = ConvertedTable.open(self._folder, spec)
        scope = self._scope
        if not table.exists():
            return self._from_raw(self._scrape.for_parsing(spec.name), spec, columns)
        if not scope.allow_incomplete:
            table.require_complete()
        df = table.read_declared(
            table.labels_of_years(scope.first_year, scope.last_year)
        )
        if table.label_column != YEAR_LABEL:
            df = df.withColumn(YEAR_LABEL, year_label(col("year")))
        return self._inside(df, spec).select(*columns or (*spec.columns, YEAR_LABEL))

    def matching(
        self, spec: TableSpec, filter_col: str, condition: Column, *columns: str
    ) -> DataFrame:
        """Like `converted`, but return only rows that satisfy a condition on `filter_col`."""
        if self.is_stored(spec):
            return self.converted(spec).filter(condition).select(*columns or "*")
        raw_df = filter_raw_rows(
            self._scrape.for_parsing(spec.name), spec, filter_col, condition
        )
        return self._from_raw(raw_df, spec, columns)

    def _from_raw(
        self, raw_df: DataFrame, spec: TableSpec, columns: Sequence[str]
    ) -> DataFrame:
        columns = columns or (*spec.columns, YEAR_LABEL)
        filter_cols = [name for name, _ in self._scope.filters]
        if self._scope.sector is not None:
            filter_cols.append(
                self._scope.sector_column if spec is TENDER_DETAILS else "tender_id"
            )
        if not filter_cols:
            return convert_rows(raw_df, spec, self._scrape.dictionary, columns)
        df = convert_rows(
            raw_df, spec, self._scrape.dictionary, sorted({*columns, *filter_cols})
        )
        return self._inside(with_pushdown_barrier(df), spec).select(*columns)

    def _inside(self, df: DataFrame, spec: TableSpec) -> DataFrame:
        scope = self._scope
        for _, condition in scope.filters:
            df = df.filter(condition)
        if scope.sector is None:
            return df
        sector = empty_to_null(scope.sector_column)
        if spec is TENDER_DETAILS:
            return df.filter(sector == scope.sector)
        notices = self.unfiltered.notices("tender", scope.sector_column).dropna()
        sectors = notices.groupBy("tender").agg(F.min(sector).alias("sector"))
        tenders = sectors.filter(col("sector") == scope.sector).selectExpr(
            "tender AS tender_id"
        )
        return lookup_join(
            df.filter("tender_id <> ''"), tenders, ["tender_id"], "left_semi"
        )

    def pooled_awards(self, *columns: str) -> DataFrame:
        """Union the awards with any backlog pages, recording each row's source in `table_name`."""
        awards = self.awards(*columns).withColumn("table_name", lit(AOC_DETAILS.name))
        if not self._scrape.holds(BACKLOG):
            return awards
        pages = self._scrape.table(BACKLOG).withColumn(
            KEY, col("page_no").cast("string")
        )
        backlog = _select_facts(
            lambda *cols: self._from_raw(pages, AOC_DETAILS, cols), AWARD_FACTS, columns
        )
        return awards.unionByName(backlog.withColumn("table_name", lit(BACKLOG)))

    def awards(self, *columns: str) -> DataFrame:
        return _select_facts(partial(self.converted, AOC_DETAILS), AWARD_FACTS, columns)

    def notices(self, *columns: str) -> DataFrame:
        return _select_facts(
            partial(self.converted, TENDER_DETAILS), NOTICE_FACTS, columns
        )

    def tender_listings(self, *columns: str) -> DataFrame:
        return _select_facts(
            partial(self.converted, TENDERS), TENDER_LISTING_FACTS, columns
        )

    def award_listings(self, *columns: str) -> DataFrame:
        return _select_facts(
            partial(self.converted, AOC_TENDERS), AWARD_LISTING_FACTS, columns
        )

    def wins(self, *columns: str) -> DataFrame:
        """Explode awards to one row per award and `winner`, with the award's `winner_count`.

        `winner_no` is 0 on exactly one row per award, so aggregations can count each award once.
        """
        return self.awards(*columns, "winners").selectExpr(
            *columns,
            "size(winners) AS winner_count",
            "posexplode(winners) AS (winner_no, winner)",
        )
