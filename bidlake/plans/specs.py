"""Specs for the scraped tables. These are the single source of truth for every job."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from bidlake.functions.numbers import AMOUNT, COUNT, SQL_TYPES

KEY = "internal_id"
# Key of a test row that the scraper left in the source data.
TEST_KEY = "test_id_1"
YEAR_LABEL = "year_label"
PERIOD_LABEL = "period_label"
PARSED_SUFFIX = "_parsed"


@dataclass(frozen=True)
class JsonField:
    """Mapping from a page's JSON key to a flat column. `kind` is amount, count or a SQL type."""

    key: str
    column: str
    kind: str = "string"

    @property
    def sql_type(self) -> str:
        return SQL_TYPES.get(self.kind, self.kind)


@dataclass(frozen=True)
class TableSpec:
    """Schema and conversion rules for a source table.

    Attributes:
        source_columns: the raw columns; all are strings except `year`.
        columns: the converted columns in storage order, excluding the partition label.
        state_columns: the columns concatenated for state tagging.
        search_column: the free-text column used for phrase search.
        published_column: the publication timestamp string; None if the table has only a year.
        published_has_offset: whether to strip a trailing UTC offset before parsing that string.
        portal_times, scrape_times: timestamp strings that each get a `_parsed` column.
        fields: the known JSON fields of a detail page.
    """

    name: str
    source_columns: tuple[str, ...]
    columns: tuple[str, ...]
    state_columns: tuple[str, ...]
    search_column: str
    published_column: str | None = None
    published_has_offset: bool = False
    portal_times: tuple[str, ...] = ()
    scrape_times: tuple[str, ...] = ()
    fields: tuple[JsonField, ...] = ()

    def field(self, column: str) -> JsonField | None:
        return next((field for field in self.fields if field.column == column), None)

    def sql_type(self, column: str) -> str:
        if field := self.field(column):
            return field.sql_type
        if column.endswith(PARSED_SUFFIX):
            return "timestamp_ntz"
        return "bigint" if column == "year" else "string"

    @property
    def source_schema(self) -> str:
        return ", ".join(
            f"{name} {self.sql_type(name)}" for name in self.source_columns
        )

    @property
    def schema(self) -> str:
        return ", ".join(f"{name} {self.sql_type(name)}" for name in self.columns)


def _names(text: str) -> tuple[str, ...]:
    return tuple(text.split())


def _build_detail_spec(
    name: str, fields: tuple[JsonField, ...], **spec_kwargs
) -> TableSpec:
    base_cols = _names("internal_id tender_id scraped_at scraped_at_parsed year state")
    return TableSpec(
        name=name,
        source_columns=_names("internal_id tender_id scraped_at details_json"),
        columns=(*base_cols, *(field.column for field in fields), "raw_json"),
        scrape_times=("scraped_at",),
        fields=fields,
        **spec_kwargs,
    )


# Field labels on the portal's award page, mapped to their output columns.
AWARD_PAGE_FIELDS = (
    JsonField("Tender Type", "tender_type"),
    JsonField("Contract Date", "contract_date"),
    JsonField("Contract Value", "contract_value", AMOUNT),
    JsonField("Published Date", "published_date"),
    JsonField("Tender Document", "tender_document_url"),
    JsonField("Tender Ref. No.", "tender_ref_no"),
    JsonField("Organisation Name", "organisation_name"),
    JsonField("Tender Description", "tender_description"),
    JsonField("Number of bids received", "num_bids_received", COUNT),
    JsonField("Name of the selected bidder(s)", "selected_bidders"),
    JsonField("Address of the selected bidder(s)", "selected_bidder_address"),
    JsonField(
        "Date of Completion/Completion Period in Days", "completion_period_days", COUNT
    ),
)

# Field labels on the portal's tender page, mapped to their output columns.
TENDER_PAGE_FIELDS = (
    JsonField("Tender Reference Number", "tender_reference_number"),
    JsonField("Tender Title", "tender_title"),
    JsonField("Organisation Name", "organisation_name"),
    JsonField("Organisation Type", "organisation_type"),
    JsonField("Tender Category", "tender_category"),
    JsonField("Tender Type", "tender_type"),
    JsonField("Product Category", "product_category"),
    JsonField("Product Sub-Category", "product_sub_category"),
    JsonField("ePublished Date", "epublished_date"),
    JsonField("Bid Opening Date", "bid_opening_date"),
    JsonField("Bid Submission Start Date", "bid_submission_start_date"),
    JsonField("Bid Submission End Date", "bid_submission_end_date"),
    JsonField("Document Download Start Date", "doc_download_start_date"),
    JsonField("Document Download End Date", "doc_download_end_date"),
    JsonField("EMD", "emd_amount", AMOUNT),
    JsonField("Tender Fee", "tender_fee_amount", AMOUNT),
    JsonField("Location", "location"),
    JsonField("Address", "address"),
    JsonField("Name", "contact_officer_name"),
    JsonField("Work Description", "work_description"),
    JsonField("Tender Document", "tender_document_url"),
)

AOC_TENDERS = TableSpec(
    name="aoc_tenders",
    source_columns=_names(
        "internal_id portal_type year sl_no aoc_date closing_date title ref_no tender_id"
        " org_name detail_url partition_id"
    ),
    columns=_names(
        "internal_id portal_type year sl_no aoc_date closing_date title ref_no tender_id"
        " org_name state detail_url partition_id"
    ),
    state_columns=("org_name",),
    search_column="title",
)

AOC_DETAILS = _build_detail_spec(
    "aoc_details",
    AWARD_PAGE_FIELDS,
    state_columns=("organisation_name",),
    search_column="tender_description",
    published_column="published_date",
)

TENDERS = TableSpec(
    name="tenders",
    source_columns=_names(
        "internal_id tender_id detail_url status organisation_name title reference_number"
        " portal_type serial_number e_published_date bid_submission_closing_date"
        " tender_opening_date corrigendum_url scraped_at partition_id"
    ),
    columns=_names(
        "internal_id tender_id detail_url status organisation_name title reference_number"
        " portal_type serial_number e_published_date e_published_date_parsed"
        " bid_submission_closing_date bid_submission_closing_date_parsed"
        " tender_opening_date tender_opening_date_parsed corrigendum_url scraped_at"
        " year state partition_id"
    ),
    state_columns=("organisation_name",),
    search_column="title",
    published_column="e_published_date",
    published_has_offset=True,
    portal_times=(
        "e_published_date",
        "bid_submission_closing_date",
        "tender_opening_date",
    ),
)

TENDER_DETAILS = _build_detail_spec(
    "tender_details",
    TENDER_PAGE_FIELDS,
    state_columns=("organisation_name", "location"),
    search_column="work_description",
    published_column="epublished_date",
)

TABLES = (AOC_TENDERS, AOC_DETAILS, TENDERS, TENDER_DETAILS)
DETAIL_TABLES = (AOC_DETAILS, TENDER_DETAILS)

# Award pages that the main scrape missed. They are not converted, but some audits include them.
BACKLOG = "aoc_backlog"

# Declared schemas for every table that a scrape directory can contain.
SOURCE_SCHEMAS = {
    **{spec.name: spec.source_schema for spec in TABLES},
    "tender_rescrapes": f"arrival_no bigint, {TENDERS.source_schema}",
    BACKLOG: "page_no bigint, tender_id string, scraped_at string, details_json string",
    "export_files": "file_name string, content binary",
    "checksum_lines": "line_no bigint, line_text string",
    "state_names": "state_name string, state_code string, state_type string, list_pos bigint",
    "state_synonyms": "spelling string, state_name string, list_pos bigint",
}


def select_tables(names: Iterable[str] | None = None) -> tuple[TableSpec, ...]:
    """The known tables among `names`, or all without names. Naming no known table is an error."""
    requested = set(names or ())
    if not requested:
        return TABLES
    selected = tuple(spec for spec in TABLES if spec.name in requested)
    if not selected:
        available = ", ".join(spec.name for spec in TABLES)
        raise ValueError(
            f"no known table among {sorted(requested)}; choose from {available}"
        )
    return selected
