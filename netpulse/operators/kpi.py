"""KPI evaluation: catalog formulas over aggregated counters.

Counters of one entity and slot are pivoted into one row (one column per catalogued counter
id, the known ids passed to ``pivot`` so Spark needs no extra pass to find them). Each formula
becomes a column expression guarded by the row's vendor; formulas that read other KPIs are
added in dependency layers, so a reference is a column read rather than re-inlined text. The
result is unpivoted back to a long ``(keys, kpi_code, value)`` form without another shuffle.
Ratios are therefore always taken after aggregation, never averaged.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netpulse.functions import formula as fx
from netpulse.functions.columns import QUARTER_SECONDS


@dataclass(frozen=True)
class KpiDef:
    code: str
    vendor: str
    kpi_type: str
    deleted: bool
    text: str
    parsed: fx.Formula | None
    error: str | None


def define_kpi(code: str, text: str | None, vendor: str | None, kpi_type: str | None = "VENDOR", deleted: bool = False) -> KpiDef:
    """A formula with its parsed text, or with the reason why it can't be read."""
    parsed, error = None, None
    try:
        parsed = fx.parse(text or "")
    except fx.FormulaError as exc:
        error = str(exc)
    return KpiDef(code, (vendor or "").upper(), (kpi_type or "").upper(), deleted, text, parsed, error)


def load_kpi_defs(formulas: DataFrame) -> list[KpiDef]:
    """Read the formula catalog (a small, fixed definition table) into parsed definitions."""
    rows = formulas.select("kpi_code", "kpi_formula_desc", "vendor", "kpi_type", "deleted").collect()
    return [define_kpi(*r[:4], bool(r["deleted"])) for r in rows]


def needed_defs(defs: list[KpiDef], codes: list[str]) -> list[KpiDef]:
    """The formulas of ``codes`` and all that they read, through other KPIs."""
    by_code, needed, todo = {d.code: d for d in defs}, {}, list(codes)
    while todo:
        code = todo.pop()
        if code in by_code and code not in needed:
            needed[code] = by_code[code]
            todo += by_code[code].parsed.kpis if by_code[code].parsed else ()
    return list(needed.values())


def needed_counters(defs: list[KpiDef]) -> list[int]:
    """The counters that the formulas read."""
    return sorted({counter for d in defs if d.parsed for counter in d.parsed.counters})


def counter_column(counter_id: int | str) -> str:
    return f"c{counter_id}"


def kpi_column(code: str) -> str:
    return f"k__{code}"


def shift_column(code: str, slots: int) -> str:
    return f"{kpi_column(code)}__{slots}"


def _earlier(code: str, slots: int, series: list[str]) -> Column:
    """A KPI's value exactly ``slots`` quarter hours earlier in the same series."""
    back = -slots * QUARTER_SECONDS
    return F.first(kpi_column(code)).over(Window.partitionBy(*series).orderBy(F.unix_seconds("slot_start")).rangeBetween(back, back))


def pivot_counters(long_rows: DataFrame, keys: list[str], counter_ids: list[int]) -> DataFrame:
    """One row per ``keys`` with a column ``c<id>`` per catalogued counter id."""
    ids = sorted({int(i) for i in counter_ids})
    cells = [F.max(F.when(F.col("counter_id") == i, F.col("value"))).alias(counter_column(i)) for i in ids]
    return long_rows.groupBy(*keys).agg(*cells) if cells else long_rows.select(*keys).distinct()


def evaluate_kpis(
    wide: DataFrame,
    defs: list[KpiDef],
    vendor_col: str | None = "vendor",
    any_vendor: bool = False,
    series: list[str] | None = None,
) -> tuple[DataFrame, list[str], dict[str, str]]:
    """Add one ``k__<code>`` column per evaluable formula.

    A formula applies to rows of its own vendor unless ``any_vendor``. A reference to a deleted,
    unknown, unparseable or other-vendor KPI reads NULL; members of a reference cycle are
    rejected. Returns the frame, the codes added and the rejected codes with reasons.

    Formulas may read a KPI's value some slots earlier if ``series`` names the columns that, with ``slot_start``,
    identify a row: layers of formulas then alternate with windows over the slots of each series. The value is
    NULL if the series has no row exactly that much earlier.
    """
    usable = {d.code: d for d in defs if not d.deleted and d.parsed is not None}
    rejected = {d.code: d.error for d in defs if not d.deleted and d.parsed is None}
    graph = {c: set(d.parsed.kpis) for c, d in usable.items()}
    layers, cyclic = fx.dependency_layers(graph)
    for c in cyclic:
        rejected[c] = "reference cycle"
    if series is None:
        rejected |= {c: "time shift without a series" for c, d in usable.items() if d.parsed.shifts}
    present = set(wide.columns)
    added: list[str] = []
    for layer in layers:
        cols: dict[str, Column] = {}
        layer = [code for code in layer if code not in rejected]
        shifts = {s for code in layer for s in usable[code].parsed.shifts if s[0] in added}
        if shifts := {shift_column(*s): _earlier(*s, series) for s in sorted(shifts) if shift_column(*s) not in wide.columns}:
            wide = wide.withColumns(shifts)
        for code in layer:
            d = usable[code]

            def resolve(kind: str, ref: str, d: KpiDef = d) -> Column:
                if kind == "counter":
                    name = counter_column(ref)
                    return F.col(name) if name in present else F.lit(None).cast("double")
                if kind == "attribute":
                    return F.col(ref) if ref in present else F.lit(None).cast("string")
                code, _, slots = ref.partition(":")
                target = usable.get(code)
                same_vendor = target is not None and (any_vendor or target.vendor == d.vendor)
                if code in added and same_vendor:
                    return F.col(shift_column(code, int(slots)) if kind == "shift" else kpi_column(code))
                return F.lit(None).cast("double")

            try:
                expr = fx.as_number(fx.to_column(d.parsed, resolve))
            except fx.FormulaError as exc:
                rejected[code] = str(exc)
                continue
            if not any_vendor and vendor_col is not None:
                expr = F.when(F.upper(F.col(vendor_col)) == d.vendor, expr)
            cols[kpi_column(code)] = expr
        if cols:
            wide = wide.withColumns(cols)
            added.extend(c[len("k__"):] for c in cols)
    return wide, added, rejected


def kpis_long(wide: DataFrame, keys: list[str], codes: list[str]) -> DataFrame:
    """Unpivot ``k__<code>`` columns to (keys, kpi_code, value), keeping non-NULL values."""
    if not codes:
        return wide.select(*keys, F.lit(None).cast("string").alias("kpi_code"),
                           F.lit(None).cast("double").alias("value")).limit(0)
    pairs = F.array(*[F.struct(F.lit(c).alias("kpi_code"), F.col(kpi_column(c)).alias("value")) for c in codes])
    return (
        wide.select(*keys, F.explode(pairs).alias("kv"))
        .select(*keys, "kv.kpi_code", "kv.value")
        .filter(F.col("value").isNotNull())
    )


def vendor_defs(defs: list[KpiDef], counters_only: bool = False) -> list[KpiDef]:
    """Live VENDOR formulas; with ``counters_only``, only those that read no other KPI."""
    out = [d for d in defs if d.kpi_type == "VENDOR" and not d.deleted]
    if counters_only:
        out = [d for d in out if d.parsed is not None and not d.parsed.kpis]
    return out


def compute_kpis(long_rows: DataFrame, keys: list[str], defs: list[KpiDef], counter_ids: list[int],
                 vendor_col: str = "vendor") -> tuple[DataFrame, dict[str, str]]:
    """Pivot counters per ``keys`` (which include the vendor) and evaluate ``defs``."""
    wide = pivot_counters(long_rows, keys, counter_ids)
    wide, codes, rejected = evaluate_kpis(wide, defs, vendor_col)
    return kpis_long(wide, keys, codes), rejected


def generic_kpis(nested_long: DataFrame, wide: DataFrame, keys: list[str], defs: list[KpiDef]) -> DataFrame:
    """Vendor KPIs republished under generic codes.

    A generic formula that is exactly one ``KPI#<code>`` aliases that code's rows; any other
    generic formula is evaluated on every row's counters, whatever the vendor.
    """
    generic = [d for d in defs if d.kpi_type == "GENERIC" and not d.deleted and d.parsed is not None]
    spark = nested_long.sparkSession
    aliases = []
    direct = []
    for d in generic:
        t = (d.text or "").strip()
        m = fx.KPI_REF.fullmatch(t)
        if m:
            aliases.append((d.code, m.group(1)))
        else:
            direct.append(d)
    parts = []
    if aliases:
        amap = spark.createDataFrame(aliases, "generic_code string, kpi_code string")
        parts.append(
            nested_long.join(F.broadcast(amap), "kpi_code").select(
                *keys, "generic_code", "value", F.col("kpi_code").alias("source_code")
            )
        )
    if direct:
        vendor_named = {d.code: d for d in defs if d.kpi_type == "VENDOR" and not d.deleted}
        avail = [KpiDef(c, "", "VENDOR", False, d.text, d.parsed, d.error) for c, d in vendor_named.items()]
        ev, codes, _ = evaluate_kpis(wide, avail + [KpiDef(d.code, "", "GENERIC", False, d.text, d.parsed, d.error) for d in direct],
                                     vendor_col=None, any_vendor=True)
        long = kpis_long(ev, keys, [d.code for d in direct if d.code in codes])
        parts.append(long.select(*keys, F.col("kpi_code").alias("generic_code"), "value",
                                 F.lit(None).cast("string").alias("source_code")))
    if not parts:
        return nested_long.select(*keys, F.lit(None).cast("string").alias("generic_code"), "value",
                                  F.lit(None).cast("string").alias("source_code")).limit(0)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def resolve_kpi_counters(formulas: DataFrame, catalog: DataFrame, requested: list[str] | None = None) -> DataFrame:
    """Counters each requested KPI needs, following live sub-KPIs to a fixed point.

    The walk runs over the formula catalog on the driver (a small definition table); the
    counter names come from a join with the counter catalog.
    """
    defs = {d.code: d for d in load_kpi_defs(formulas) if not d.deleted}
    roots = [c for c in (requested if requested is not None else sorted(defs)) if c in defs]
    rows = []
    for root in roots:
        seen, stack, counters = set(), [root], []
        while stack:
            code = stack.pop()
            if code in seen or code not in defs:
                continue
            seen.add(code)
            text = defs[code].text or ""
            counters.extend(fx.counter_refs(text))
            stack.extend(fx.kpi_refs(text))
        for cid in dict.fromkeys(counters):
            rows.append((root, int(cid)))
    spark = formulas.sparkSession
    needs = spark.createDataFrame(rows, "kpi_code string, counter_id bigint")
    cat = catalog.select("counter_id", "raw_file_counter_id", "category_name")
    return needs.join(F.broadcast(cat), "counter_id", "left").select(
        "kpi_code", "counter_id", "raw_file_counter_id", "category_name"
    )
