"""Data-quality rules of the sales fact: row rules, the seven load gates and their evidence.

Row rules flag each sales row; the uniqueness rule needs the row count of its
(book_id, published_at) pair. All gates run in one job; only a single row of counts
reaches the driver.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimflow import schemas
from dimflow.functions import cleaning

REASONS = (
    "null_key", "null_published_at", "null_units", "null_amount",
    "negative_units", "negative_amount", "duplicate_key",
)

GATES = (
    "required_tables", "required_columns", "not_null", "unique_key",
    "non_negative", "coercion", "output_grain",
)

# Into how many shares the sales of one combination of ids are dealt for a join.
SPREAD = 32


def _is_true(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def rule_conditions() -> dict[str, Column]:
    """Per-row conditions of every rule except uniqueness; each is true when the rule is broken."""
    return {
        "null_key": reduce(lambda a, b: a | b, [F.col(c).isNull() for c in schemas.ID_COLUMNS]),
        "null_published_at": F.col("published_at").isNull(),
        "null_units": F.col("units_sold").isNull(),
        "null_amount": F.col("sales_amount").isNull(),
        "negative_units": _is_true(F.col("units_sold") < 0),
        "negative_amount": _is_true(F.col("sales_amount") < 0),
    }


def null_safe_join(left: DataFrame, right: DataFrame, keys: tuple[str, ...], how: str) -> DataFrame:
    """Join on ``keys`` with nulls equal to nulls; the right side's key columns are dropped."""
    renamed = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys],
                           *[c for c in right.columns if c not in keys])
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(renamed[f"__r_{k}"]) for k in keys])
    joined = left.join(renamed, cond, how)
    if how in ("left_semi", "left_anti"):
        return joined
    return joined.drop(*[f"__r_{k}" for k in keys])


def coerce_sales(sales: DataFrame) -> DataFrame:
    """Type a sales extract whose columns may arrive as text.

    Ids, page count and units must be whole numbers (a fractional value becomes
    null and fails the coercion gate), the date must be a timestamp or ISO text,
    and the amount is rounded to cents. Values that do not parse become null.
    """
    whole = {"book_id": "bigint", "author_id": "bigint", "genre_id": "bigint",
             "language_id": "bigint", "page_count": "int", "units_sold": "bigint"}
    return sales.select(
        *[cleaning.coerce_whole_number(c, t).alias(c) for c, t in whole.items() if c != "units_sold"],
        cleaning.coerce_timestamp("published_at").alias("published_at"),
        cleaning.coerce_whole_number("units_sold").alias("units_sold"),
        cleaning.coerce_money("sales_amount").alias("sales_amount"))


def pair_counts(sales: DataFrame, keys: tuple[str, ...] = schemas.GRAIN) -> DataFrame:
    """Rows per key pair, nulls forming their own pairs."""
    return sales.groupBy(*keys).agg(F.count(F.lit(1)).alias("occurrences"))


def duplicate_pairs(sales: DataFrame, keys: tuple[str, ...] = schemas.GRAIN) -> DataFrame:
    """Key pairs held by two or more rows."""
    return pair_counts(sales, keys).where(F.col("occurrences") > 1)


def _broken_rules(repeated: Column) -> Column:
    conds = {**rule_conditions(), "duplicate_key": repeated}
    return F.array_compact(F.array(*[F.when(conds[r], F.lit(r)) for r in REASONS]))


def with_reasons(sales: DataFrame) -> DataFrame:
    """Adds ``reasons``: the names of the broken rules in fixed order (empty when valid)."""
    dups = duplicate_pairs(sales).select(*schemas.GRAIN, F.lit(True).alias("__dup"))
    flagged = null_safe_join(sales, dups, schemas.GRAIN, "left")
    return flagged.withColumn("reasons", _broken_rules(F.col("__dup").isNotNull())).drop("__dup")


def with_reasons_in_one_pass(sales: DataFrame) -> DataFrame:
    """Like ``with_reasons`` for sales that are costly to read: they are read and dealt out once.

    Rows that share a pair meet in one task, also those without one.
    """
    counted = sales.withColumn("__rows", F.count(F.lit(1)).over(Window.partitionBy(*schemas.GRAIN)))
    return counted.withColumn("reasons", _broken_rules(F.col("__rows") > 1)).drop("__rows")


def valid_sales(sales: DataFrame) -> DataFrame:
    """Rows with all ids, date and measures present, measures not negative, and a unique pair.

    Nearly every pair is unique, so rows are dealt out by pair as they are: grouping them
    where they are read would hold whole files in memory and merge next to nothing.
    """
    broken = reduce(lambda a, b: a | b, rule_conditions().values())
    keyed = sales.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in schemas.GRAIN]))
    counted = keyed.withColumn("__rows", F.count(F.lit(1)).over(Window.partitionBy(*schemas.GRAIN)))
    return counted.where((F.col("__rows") == 1) & ~broken).select(*sales.columns)


def valid_sales_by_book(sales: DataFrame) -> DataFrame:
    """``valid_sales`` with the sales of a book side by side, for steps that go on to reduce or store them.

    Rows are dealt out by ranges of book and date: most books lie within one range, so their
    sales are reduced before they are moved again; a bestseller's are spread over many.
    """
    return valid_sales(sales.repartitionByRange(*schemas.GRAIN))


def reject_invalid_rows(sales: DataFrame) -> DataFrame:
    """Rows breaking at least one rule, as stored, with every reason."""
    return (with_reasons(sales).where(F.size("reasons") > 0)
            .select(*schemas.SALES.fieldNames(), "reasons"))


def rejection_reason_counts(rejected: DataFrame) -> DataFrame:
    """Rejected rows per reason; a row with two reasons counts under both."""
    return (rejected.select(F.explode("reasons").alias("reason"))
            .groupBy("reason").agg(F.count(F.lit(1)).alias("n_rows")))


def negative_measure_rows(sales: DataFrame) -> DataFrame:
    """Rows with negative units or amount, flagged by which test failed."""
    conds = rule_conditions()
    return (sales.withColumn("negative_units", conds["negative_units"])
            .withColumn("negative_amount", conds["negative_amount"])
            .where(F.col("negative_units") | F.col("negative_amount")))


def coercion_failures(sales: DataFrame) -> DataFrame:
    """Rows whose date or measures are missing, with the names of the missing ones."""
    checked = ("published_at", "units_sold", "sales_amount")
    missing = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in checked]))
    return sales.withColumn("missing", missing).where(F.size("missing") > 0)


def fk_null_counts(sales: DataFrame) -> DataFrame:
    """Rows with a null in each foreign key column, one row per column."""
    counts = sales.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in schemas.ID_COLUMNS])
    return counts.unpivot([], list(schemas.ID_COLUMNS), "column_name", "null_rows")


def duplicate_sale_keys(sales: DataFrame) -> DataFrame:
    """Pairs held by several rows; ``distinct_rows`` 1 means exact copies only."""
    full_row = F.struct(*schemas.SALES.fieldNames())
    return (sales.groupBy(*schemas.GRAIN)
            .agg(F.count(F.lit(1)).alias("occurrences"),
                 F.count_distinct(full_row).alias("distinct_rows"))
            .where(F.col("occurrences") > 1))


def duplicate_key_sample(sales: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` smallest duplicated pairs, the deterministic sample a failed gate reports."""
    return (duplicate_pairs(sales)
            .orderBy(F.col("book_id").asc_nulls_first(), F.col("published_at").asc_nulls_first())
            .limit(n))


def lookup_multiplicity(sales: DataFrame, lookups: dict[str, DataFrame]) -> DataFrame:
    """Adds ``matches``: how many rows the inner star join makes of each sales row.

    Each lookup is reduced to (id, rows holding it) first, so the fan-out is
    counted without being materialised.
    """
    out = sales
    factors = []
    for table, id_col, _ in schemas.LOOKUPS:
        m = f"__m_{id_col}"
        counts = (lookups[table].where(F.col(id_col).isNotNull())
                  .groupBy(id_col).agg(F.count(F.lit(1)).alias(m)))
        out = out.join(counts, id_col, "left")
        factors.append(F.coalesce(F.col(m), F.lit(0)))
    matches = reduce(lambda a, b: a * b, factors)
    return out.withColumn("matches", matches).drop(*[f"__m_{c}" for _, c, _ in schemas.LOOKUPS])


def sale_matches(sales: DataFrame, lookups: dict[str, DataFrame]) -> DataFrame:
    """Adds ``matches`` to every sales row, looked up once per combination of ids.

    Few combinations make no row or several; only those are joined back, each in ``SPREAD``
    copies that share its sales by date. A bestseller's sales so meet theirs in many tasks,
    and are read past it rather than sorted.
    """
    combinations = lookup_multiplicity(sales.select(*schemas.ID_COLUMNS).distinct(), lookups)
    unusual = (combinations.where(F.col("matches") != 1).withColumnRenamed("matches", "__unusual")
               .withColumn("__share", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1)))))
    shared = sales.withColumn("__share", F.pmod(F.hash("published_at"), F.lit(SPREAD)))
    return (null_safe_join(shared, unusual.hint("shuffle_hash"), (*schemas.ID_COLUMNS, "__share"), "left")
            .withColumn("matches", F.coalesce(F.col("__unusual"), F.lit(1))).drop("__unusual", "__share"))


def joined_rows(sales: DataFrame, lookups: dict[str, DataFrame]) -> int:
    """How many rows the inner star join makes of ``sales``, without making them."""
    combinations = sales.groupBy(*schemas.ID_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum(F.col("n") * F.col("matches"))
    return lookup_multiplicity(combinations, lookups).agg(F.coalesce(total, F.lit(0)).cast("long")).first()[0]


def pair_matches(sales: DataFrame, lookups: dict[str, DataFrame]) -> DataFrame:
    """Per pair, nulls equal, its sales rows and the rows that the star join makes of them."""
    matched = sale_matches(sales.select(*schemas.ID_COLUMNS, "published_at"), lookups)
    return matched.groupBy(*schemas.GRAIN).agg(F.count(F.lit(1)).alias("rows"), F.sum("matches").alias("joined_rows"))


def wide_grain_violations(sales: DataFrame, lookups: dict[str, DataFrame]) -> DataFrame:
    """Pairs that occur more than once in the star join of all sales rows, nulls equal."""
    return pair_matches(sales, lookups).where(F.col("joined_rows") > 1).drop("rows")


def unmatched_fact_keys(sales: DataFrame, lookups: dict[str, DataFrame]) -> DataFrame:
    """Non-null fact ids without a lookup row, with the sales rows each loses in the join."""
    parts = []
    for table, id_col, _ in schemas.LOOKUPS:
        per_id = (sales.where(F.col(id_col).isNotNull())
                  .groupBy(id_col).agg(F.count(F.lit(1)).alias("sale_rows")))
        known = lookups[table].select(id_col)
        parts.append(per_id.join(known, id_col, "left_anti")
                     .select(F.lit(table).alias("lookup"), F.col(id_col).alias("missing_id"),
                             "sale_rows"))
    return reduce(DataFrame.unionByName, parts)


def lookup_duplicate_keys(lookups: dict[str, DataFrame]) -> DataFrame:
    """Lookup ids held by several rows; ``names`` counts distinct names, a null as one value."""
    parts = []
    for table, id_col, name_col in schemas.LOOKUPS:
        name = F.col(name_col)
        parts.append(
            lookups[table].where(F.col(id_col).isNotNull()).groupBy(id_col)
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 (F.count_distinct(name) + F.max(name.isNull().cast("long"))).alias("names"))
            .where(F.col("n_rows") >= 2)
            .select(F.lit(table).alias("lookup"), F.col(id_col).alias("id"), "n_rows", "names"))
    return reduce(DataFrame.unionByName, parts)


def _as_text(c: Column, data_type) -> Column:
    name = data_type.typeName()
    if name.startswith("timestamp"):
        # A cast keeps the wall clock; date_format would pass through the session's zone.
        return F.substring(c.cast("string"), 1, 19)
    return c.cast("string")


def column_profile(df: DataFrame) -> DataFrame:
    """Rows, nulls, distinct values and range of every column.

    Each column is profiled from its own pre-aggregated distinct values, which
    reads one column of the scan and avoids the row expansion of many distinct
    aggregates in one pass.
    """
    parts = []
    for fld in df.schema.fields:
        c = F.col(fld.name)
        per_value = df.groupBy(c.alias("v")).agg(F.count(F.lit(1)).alias("n"))
        v = F.col("v")
        parts.append(per_value.agg(
            F.lit(fld.name).alias("column_name"),
            F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n_rows"),
            F.coalesce(F.sum(F.when(v.isNull(), F.col("n"))), F.lit(0)).cast("long").alias("null_rows"),
            F.count(v).alias("distinct_values"),
            _as_text(F.min(v), fld.dataType).alias("min_value"),
            _as_text(F.max(v), fld.dataType).alias("max_value"),
        ))
    return reduce(DataFrame.unionByName, parts)


class GateError(ValueError):
    """A load gate found violations; ``report`` holds every gate's counts."""

    def __init__(self, gate: str, message: str, report: list[dict]):
        super().__init__(message)
        self.gate = gate
        self.report = report


@dataclass
class GateOutcome:
    report: list[dict]
    failed_gate: str | None = None
    message: str | None = None
    details: dict = field(default_factory=dict)

    def raise_if_failed(self) -> None:
        if self.failed_gate is not None:
            raise GateError(self.failed_gate, self.message, self.report)


def _missing(bundle: dict[str, DataFrame]) -> tuple[list[str], list[str]]:
    missing_tables = [t for t in schemas.BUNDLE_TABLES if t not in bundle]
    missing_columns = []
    for table, cols in schemas.REQUIRED_COLUMNS.items():
        if table in bundle:
            have = set(bundle[table].columns)
            missing_columns += [f"{table}.{c}" for c in cols if c not in have]
    return missing_tables, missing_columns


def gate_counts(bundle: dict[str, DataFrame]) -> DataFrame:
    """One row with the violation counts of gates 3 to 7 and per-column detail, in one job.

    Only the pair gates need sales grouped by pair; the others count rows where they are read.
    """
    sales = bundle[schemas.SALES_TABLE].select(*schemas.SALES.fieldNames())
    conds = rule_conditions()
    by_row = sales.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in schemas.ID_COLUMNS],
        F.count_if(conds["null_key"]).alias("not_null"),
        F.count_if(conds["negative_units"]).alias("neg_units_sold"),
        F.count_if(conds["negative_amount"]).alias("neg_sales_amount"),
        F.count_if(conds["negative_units"] | conds["negative_amount"]).alias("non_negative"),
        F.count_if(F.col("published_at").isNull()).alias("null_published_at"),
        F.count_if(F.col("units_sold").isNull()).alias("null_units_sold"),
        F.count_if(F.col("sales_amount").isNull()).alias("null_sales_amount"),
        F.count_if(conds["null_published_at"] | conds["null_units"] | conds["null_amount"])
        .alias("coercion"),
    )
    by_pair = pair_matches(sales, {t: bundle[t] for t in schemas.LOOKUP_TABLES}).agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count_if(F.col("rows") > 1).alias("unique_key"),
        F.count_if(F.col("joined_rows") > 1).alias("output_grain"),
        F.coalesce(F.sum("joined_rows"), F.lit(0)).cast("long").alias("joined_rows"),
    )
    return by_row.crossJoin(by_pair)


def check_gates(bundle: dict[str, DataFrame]) -> GateOutcome:
    """Evaluate all seven gates; the first failing one in firing order stops the run."""
    missing_tables, missing_columns = _missing(bundle)
    violations: dict[str, int | None] = {g: None for g in GATES}
    violations["required_tables"] = len(missing_tables)
    violations["required_columns"] = len(missing_columns) if not missing_tables else None
    detail: dict = {}
    if not missing_tables and not missing_columns:
        detail = gate_counts(bundle).first().asDict()
        for g in GATES[2:]:
            violations[g] = int(detail[g])
    report, failed, message = [], None, None
    for order, gate in enumerate(GATES, start=1):
        v = violations[gate]
        passed = v == 0 if v is not None else None
        stops = failed is None and passed is not True
        if stops:
            failed = gate
            message = _message(gate, missing_tables, missing_columns, detail, bundle)
        report.append({"gate_order": order, "gate": gate, "violations": v,
                       "passed": passed, "stops_run": stops})
    return GateOutcome(report, failed, message, detail)


def _message(gate, missing_tables, missing_columns, detail, bundle) -> str:
    if gate == "required_tables":
        return f"missing tables: {', '.join(missing_tables)}"
    if gate == "required_columns":
        return f"missing columns: {', '.join(missing_columns)}"
    if gate == "not_null":
        cols = [c for c in schemas.ID_COLUMNS if detail.get(f"null_{c}")]
        return f"{detail['not_null']} sales lack a key, first in column {schemas.SALES_TABLE}.{cols[0]}"
    if gate == "unique_key":
        sample = ", ".join(f"(book_id={r.book_id}, published_at={r.published_at}, rows={r.occurrences})"
                           for r in duplicate_key_sample(bundle[schemas.SALES_TABLE]).collect())
        return (f"{detail['unique_key']} books were sold more than once at one instant, among them {sample}")
    if gate == "non_negative":
        col = "units_sold" if detail.get("neg_units_sold") else "sales_amount"
        return f"sales below zero in column {col}"
    if gate == "coercion":
        col = next(c for c in ("published_at", "units_sold", "sales_amount") if detail.get(f"null_{c}"))
        return f"sales without a readable {col}"
    return f"{detail['output_grain']} pairs of a book and an instant would have several rows in the wide table"


def gate_report(spark: SparkSession, bundle: dict[str, DataFrame]) -> DataFrame:
    """The gate report as a table: one row per gate in firing order."""
    outcome = check_gates(bundle)
    return spark.createDataFrame(
        outcome.report,
        "gate_order int, gate string, violations bigint, passed boolean, stops_run boolean")
