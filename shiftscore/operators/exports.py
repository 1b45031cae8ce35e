"""Export CSV records to change rows for the staging merge.

Header labels of the source system map to the library's column names.
Per member the mapping is resolved once (positions in the header) and
applied to every record with ``get``; a column the member lacks is marked
absent so the merge keeps its stored value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftscore.functions.text import clean_key, strip_ws
from shiftscore.operators.facts import DATE_PART_COLUMNS
from shiftscore.operators.merge import STAGE_VALUES, has
from shiftscore.sources.archives import clean_header_name, route_dataset

# Source-system header labels and the column each one fills.
LABELS = {
    "reporter": "Pelapor",
    "reporter_company": "Perusahaan Pelapor",
    "source": "Sumber Data",
    "subcategory": "Sub Ketidaksesuaian",
    "mode": "Jenis TP",
    "status": "Status",
    "due_text": "Due Date Penyelesaian",
    "owner_company": "Perusahaan PIC",
    "owner": "PIC",
    "created_text": "Tanggal Pembuatan",
    "description": "Deskripsi",
    "photo": "Foto Laporan",
    "role": "Tipe Observer",
    "area": "Lokasi",
    "coachee_id": "NPK Coachee",
    "topic": "Topik",
    "observee_id": "NPK Observee",
    "year": "Tahun",
    "month": "Bulan",
    "day": "Tanggal",
    "hour": "Jam",
    "minute": "Menit",
}
# The acting person's label per dataset. A member may carry several people's
# labels; only its dataset's own one names who is credited.
PERSON_LABELS = {
    "findings": "NPK Pelapor",
    "observations": "NPK Pelapor",
    "coachings": "NPK Coach",
    "oak": "NPK Karyawan Observer",
}
# Business-key label per dataset, matched exactly; a member without it loads
# nothing. Findings accept "Task" when "#Task" is absent.
KEY_LABELS = {
    "findings": "#Task",
    "observations": "No ID",
    "coachings": "No ID",
    "oak": "No Id",
}
TASK_LABEL, TASK_ALIAS = "#Task", "Task"
ROLE_LABEL = "Tipe Observer"


def member_names(records: DataFrame) -> DataFrame:
    """Per record: cleaned header names, with the findings key alias."""
    names = F.transform("header", lambda n: clean_header_name(n))
    aliased = F.when(
        (F.col("dataset") == "findings") & ~F.array_contains(names, TASK_LABEL),
        F.transform(names, lambda n: F.when(n == TASK_ALIAS, F.lit(TASK_LABEL)).otherwise(n))
    ).otherwise(names)
    return (records.withColumn("dataset", route_dataset("archive"))
            .withColumn("names", aliased))


def key_alias_summary(records: DataFrame) -> DataFrame:
    """Per findings member: the key column and whether 'Task' was renamed.

    Members without a usable header have no key column."""
    heads = member_names(records.where(F.col("row_ord") == 0)).where(
        F.col("dataset") == "findings")
    raw = F.transform("header", lambda n: clean_header_name(n))
    has_task = F.coalesce(F.array_contains(raw, TASK_LABEL), F.lit(False))
    has_alias = F.coalesce(F.array_contains(raw, TASK_ALIAS), F.lit(False))
    return heads.select(
        "archive", "member",
        F.when(has_task | has_alias, F.lit(TASK_LABEL)).alias("key_column"),
        (~has_task & has_alias).alias("renamed"))


def _position(column: str) -> F.Column:
    """1-based header position of a column's label, 0 where it is missing."""
    if column == "person_id":
        return _own_position(PERSON_LABELS)
    return F.array_position("names", LABELS[column]) if column in LABELS else F.lit(0)


def _own_position(labels: dict[str, str]) -> F.Column:
    """Position of the label that counts in the row's dataset."""
    return F.coalesce(*[F.when(F.col("dataset") == ds, F.array_position("names", label))
                        for ds, label in labels.items()])


def _as_int(text: F.Column) -> F.Column:
    """Whole numbers in digits, with ``.0`` behind them or not; else NULL."""
    return F.regexp_extract(strip_ws(text), r"^([0-9]+)(\.0+)?$", 1).try_cast("int")


def member_layout(records: DataFrame) -> DataFrame:
    """One row per member with a usable header: its dataset and the
    1-based field position of the key and of every mapped column (0 when
    the member lacks it). Resolved once per member, not per record."""
    heads = member_names(records.where(F.col("row_ord") == 0)).where(
        F.col("header").isNotNull())
    return heads.select("archive", "member", "dataset",
                        *[c.alias(name) for name, c in _positions()])


def _positions() -> list[tuple[str, F.Column]]:
    """Position columns of the key and every mapped column, from ``names``."""
    return [("_pos_key", _own_position(KEY_LABELS)), *[(f"_pos_{c}", _position(c)) for c in STAGE_VALUES]]


def _field(pos: str) -> F.Column:
    return F.expr(f"CASE WHEN {pos} > 0 THEN nullif(get(fields, {pos} - 1), '') END")


def _mapped(records: DataFrame, batch: int) -> DataFrame:
    rows = records.where(F.col("row_ord") > 0).join(member_layout(records), ["archive", "member"])
    cols = [F.col("dataset"), clean_key(_field("_pos_key")).alias("record_key"),
            F.lit(batch).alias("batch"), F.col("archive"), F.col("member"),
            F.col("row_ord")]
    for c in STAGE_VALUES:
        value = _field(f"_pos_{c}")
        cols += [_as_int(value).alias(c) if c in DATE_PART_COLUMNS else value.alias(c),
                 (F.col(f"_pos_{c}") > 0).alias(has(c))]
    return rows.select(*cols)


def export_rejects(records: DataFrame) -> DataFrame:
    """Archive rows that cannot load cleanly, with their reasons in the
    order bad_key, bad_time, bad_due (as for the landed rows)."""
    from shiftscore.functions.time import event_time
    from shiftscore.operators.ageing import bad_due_text
    rows = _mapped(records, 0)
    reasons = F.array_compact(F.array(
        F.when(F.col("record_key").isNull(), F.lit("bad_key")),
        F.when(event_time().isNull(), F.lit("bad_time")),
        F.when((F.col("dataset") == "findings") & bad_due_text(), F.lit("bad_due"))))
    return (rows.select("dataset", "archive", "member", "row_ord", reasons.alias("reasons"))
            .where(F.size("reasons") > 0))


def export_change_rows(records: DataFrame, batch: int) -> DataFrame:
    """Data records of every member as change rows (see ``merge``).

    Empty fields read as NULL, date parts as integers (other text NULL).
    Oak members with an observer-role column keep only observer rows;
    rows whose key cleans to NULL are dropped (the blank-key filter).
    """
    out = _mapped(records, batch)
    observer_only = (F.col("dataset") == "oak") & F.col(has("role"))
    out = out.where(~observer_only | (F.upper(F.col("role")) == "OBSERVER"))
    return out.where(F.col("record_key").isNotNull())
