"""Extract-and-load, build-and-test, reports and the whole refresh.

Stages share state only through tables in a `TableStore`: the load writes the raw tables,
the build reads them and writes the marts, the reports read the marts.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelmix.operators import marts, quality, reports, staging
from channelmix.plans.jobs import warehouse
from channelmix.plans.models import Models
from channelmix.sources import TableStore, date_window
from channelmix.sources.tables import new_version_id

RAW_TABLES = ("meta_ads_daily", "google_ads_daily", "orders")
MART_TABLES = ("channel_daily", "blended_daily", "cohort_ltv")


def stamp_load(df: DataFrame, at: dt.datetime | None = None) -> DataFrame:
    """Appends `_loaded_at`, one UTC instant for the whole table."""
    at = at or dt.datetime.now(dt.timezone.utc)
    return df.withColumn("_loaded_at", F.lit(at).cast("timestamp"))


def extract(
    spark: SparkSession, source_dir: str, start: str | dt.date | None = None, end: str | dt.date | None = None
) -> dict[str, DataFrame]:
    """The three raw extracts: ads limited to the day window, orders never filtered."""
    m = Models(spark, source_dir)
    return {
        "meta_ads_daily": date_window(m.raw_meta, "date_start", start, end),
        "google_ads_daily": date_window(m.raw_google, "segments_date", start, end),
        "orders": m.raw_orders,
    }


def replace_raw_tables(
    tables: Mapping[str, DataFrame],
    store: TableStore,
    run_id: str | None = None,
    on_published: Callable[[str], None] | None = None,
) -> DataFrame:
    """Fully replaces each raw table and returns table_name and row_count.

    Every extract is first written to the run's private staging folder, so a bad record
    fails the run before any table changes. Each table is then published as a whole
    new version; a rerun after a stop publishes a complete new set and never appends.
    """
    run_id = run_id or new_version_id()
    staged = {name: store.stage(run_id, name, stamp_load(df)) for name, df in tables.items()}
    published = {}
    for name, path in staged.items():
        published[name] = store.publish(run_id, name, path)
        if on_published is not None:
            on_published(name)
    counts = [
        store.spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, path in published.items()
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def load_raw_tables(
    spark: SparkSession,
    source_dir: str,
    start: str | dt.date | None = None,
    end: str | dt.date | None = None,
    store: TableStore | None = None,
    on_published: Callable[[str], None] | None = None,
) -> DataFrame:
    """Landed pages, batches and order export to the raw tables, with their row counts."""
    store = store or warehouse(spark, source_dir).child("raw")
    return replace_raw_tables(extract(spark, source_dir, start, end), store, on_published=on_published)


def scan_raw(spark: SparkSession, target: str, name: str) -> DataFrame:
    """One raw table (meta_ads_daily, google_ads_daily or orders) from a store folder,
    as its newest committed version, without the load stamp."""
    if name not in RAW_TABLES:
        raise ValueError(f"unknown raw table {name}; expected one of {', '.join(RAW_TABLES)}")
    return TableStore(spark, target).read(name).drop("_loaded_at")


# Build: models in dependency order, each built only when its inputs passed their tests.
MODEL_INPUTS: dict[str, tuple[str, ...]] = {
    "stage_meta_ads": (),
    "stage_google_ads": (),
    "stage_shop_orders": (),
    "union_ad_spend": ("stage_meta_ads", "stage_google_ads"),
    "customer_orders": ("stage_shop_orders",),
    "channel_daily": ("union_ad_spend", "customer_orders"),
    "blended_daily": ("channel_daily",),
    "cohort_ltv": ("customer_orders",),
}


#: Tests that ordinary data fails: orders without a customer, and refunds.
KNOWN_GAPS = (("not_null", "stage_shop_orders", "customer_id"), ("ltv_non_decreasing", "cohort_ltv", None))


def build_and_test(
    raw: Mapping[str, DataFrame], marts_store: TableStore, warn_only: Collection[tuple[str, str, str | None]] = ()
) -> DataFrame:
    """Builds every model whose inputs passed, writes the marts, runs each model's tests.

    Tests in `warn_only` report their failures without holding back other models. Returns
    check, model, column_name, status (pass, warn, fail, skipped) and failures.
    """
    spark = marts_store.spark
    frames: dict[str, DataFrame] = {}
    passed: dict[str, bool] = {}
    outcome: dict[tuple[str, str, str | None], tuple[str, int | None]] = {}
    for model, inputs in MODEL_INPUTS.items():
        tests = [t for t in quality.DATA_TESTS if t[1] == model]
        if not all(passed.get(i, False) for i in inputs):
            passed[model] = False
            for t in tests:
                outcome[t] = ("skipped", None)
            continue
        frames[model] = _build_model(model, raw, frames, marts_store)
        if not tests:
            passed[model] = True
            continue
        counts = {
            (r["check"], r["model"], r["column_name"]): r["failures"]
            for r in quality.quality_report(frames, tests).collect()
        }
        for t in tests:
            outcome[t] = ("pass" if counts[t] == 0 else "warn" if t in warn_only else "fail", counts[t])
        passed[model] = all(outcome[t][0] != "fail" for t in tests)
    rows = [(c, m, col, *outcome[(c, m, col)]) for c, m, col in quality.DATA_TESTS]
    return spark.createDataFrame(
        rows, "check string, model string, column_name string, status string, failures bigint"
    )


def _build_model(
    model: str,
    raw: Mapping[str, DataFrame],
    frames: Mapping[str, DataFrame],
    marts_store: TableStore,
) -> DataFrame:
    if model == "stage_meta_ads":
        return staging.stage_meta(raw["meta_ads_daily"])
    if model == "stage_google_ads":
        return staging.stage_google(raw["google_ads_daily"])
    if model == "stage_shop_orders":
        return staging.stage_orders(raw["orders"])
    if model == "union_ad_spend":
        return staging.union_ad_spend(frames["stage_meta_ads"], frames["stage_google_ads"])
    if model == "customer_orders":
        # Marts read staged orders directly: first orders and cohorts come from
        # per-customer aggregations, which survive hot customers better than a ranking.
        return frames["stage_shop_orders"]
    if model == "channel_daily":
        built = marts.channel_daily(frames["union_ad_spend"], frames["stage_shop_orders"])
    elif model == "blended_daily":
        built = marts.blended_daily(frames["channel_daily"])
    elif model == "cohort_ltv":
        built = marts.cohort_ltv(frames["stage_shop_orders"])
    else:
        raise ValueError(f"unknown model {model}")
    return marts_store.replace(model, built)


def materialize_marts(raw: Mapping[str, DataFrame], marts_store: TableStore) -> dict[str, DataFrame]:
    """Rebuilds the three marts from the raw tables and writes each as a table.

    Staged and intermediate models stay lazy.
    """
    frames: dict[str, DataFrame] = {
        "stage_meta_ads": staging.stage_meta(raw["meta_ads_daily"]),
        "stage_google_ads": staging.stage_google(raw["google_ads_daily"]),
        "stage_shop_orders": staging.stage_orders(raw["orders"]),
    }
    frames["union_ad_spend"] = staging.union_ad_spend(frames["stage_meta_ads"], frames["stage_google_ads"])
    frames["customer_orders"] = frames["stage_shop_orders"]
    for name in MART_TABLES:
        frames[name] = _build_model(name, raw, frames, marts_store)
    return {name: frames[name] for name in MART_TABLES}


def build_and_test_models(
    spark: SparkSession,
    source_dir: str,
    store: TableStore | None = None,
    start: str | dt.date | None = None,
    end: str | dt.date | None = None,
) -> DataFrame:
    """Loads the raw tables from a source folder, then builds and tests every model."""
    store = store or warehouse(spark, source_dir)
    load_raw_tables(spark, source_dir, start, end, store=store.child("raw")).collect()
    raw = {name: scan_raw(spark, store.child("raw").root, name) for name in RAW_TABLES}
    return build_and_test(raw, store.child("analytics"))


def build_and_test_current(
    spark: SparkSession,
    source_dir: str,
    store: TableStore | None = None,
    warn_only: Collection[tuple[str, str, str | None]] = KNOWN_GAPS,
) -> DataFrame:
    """Builds and tests every model over the latest restatements and order versions.

    Restated campaign-days and orders exported again count once, so the staging keys are
    unique and the marts get written.
    """
    store = store or warehouse(spark, source_dir).child("current")
    m = Models(spark, source_dir, current=True)
    merged = {"meta_ads_daily": m.raw_meta, "google_ads_daily": m.raw_google, "orders": m.raw_orders}
    raw = {name: store.child("raw").replace(name, rows) for name, rows in merged.items()}
    return build_and_test(raw, store.child("analytics"), warn_only)


def report_datasets(marts_store: TableStore) -> dict[str, DataFrame]:
    """The three chart datasets, read from the written marts."""
    return {
        "monthly_mer": reports.monthly_mer(marts_store.read("blended_daily")),
        "roas_comparison": reports.roas_comparison(marts_store.read("channel_daily")),
        "ltv_curve": reports.ltv_curve(marts_store.read("cohort_ltv")),
    }


def stack_reports(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """The chart datasets as one long table, tagged by dataset name."""
    out = None
    for name, df in datasets.items():
        tagged = df.select(F.lit(name).alias("dataset"), *df.columns)
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    return out


def marketing_report(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Builds the marts from a source folder, then returns the three chart datasets stacked."""
    marts_store = store or warehouse(spark, source_dir).child("report-marts")
    m = Models(spark, source_dir)
    channel = marts_store.replace("channel_daily", m.channel_daily)
    marts_store.replace("blended_daily", marts.blended_daily(channel))
    marts_store.replace("cohort_ltv", m.cohort_ltv)
    return stack_reports(report_datasets(marts_store))


def report_figures(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """The chart datasets as one row per figure: report, item, metric and value.

    The item is the month, the channel, or the channel and age joined by `|`.
    """
    out = None
    for name, df in datasets.items():
        metrics = [c for c, kind in df.dtypes if kind == "double"]
        item = F.concat_ws("|", *[F.col(c).cast("string") for c in df.columns if c not in metrics])
        figures = F.inline(F.array(*[F.struct(F.lit(c).alias("metric"), F.col(c).alias("value")) for c in metrics]))
        rows = df.select(F.lit(name).alias("report"), item.alias("item"), figures)
        out = rows if out is None else out.unionByName(rows)
    return out


def refresh_current(
    spark: SparkSession,
    source_dir: str,
    store: TableStore | None = None,
    warn_only: Collection[tuple[str, str, str | None]] = KNOWN_GAPS,
) -> DataFrame:
    """Merges what landed, builds and tests the marts and publishes the three reports.

    Test results are kept as the table `tests`. A failed test that isn't in `warn_only`
    raises before any report is replaced. Returns the published figures.
    """
    store = store or warehouse(spark, source_dir).child("refresh-current")
    results = store.replace("tests", build_and_test_current(spark, source_dir, store, warn_only))
    failed = [f"{r['check']} on {r['model']}.{r['column_name'] or '*'}" for r in results.where("status = 'fail'").collect()]
    if failed:
        raise RuntimeError(f"reports not published, failed tests: {', '.join(failed)}")
    published = report_datasets(store.child("analytics"))
    return report_figures({name: store.child("reports").replace(name, df) for name, df in published.items()})


def refresh_all(
    spark: SparkSession,
    source_dir: str,
    store: TableStore | None = None,
    start: str | dt.date | None = None,
    end: str | dt.date | None = None,
) -> DataFrame:
    """Load, build with its tests, then the reports when every mart was built.

    Returns one row per step: stage, name, status and rows (row count or failures).
    """
    store = store or warehouse(spark, source_dir).child("refresh")
    loaded = load_raw_tables(spark, source_dir, start, end, store=store.child("raw")).collect()
    raw = {name: scan_raw(spark, store.child("raw").root, name) for name in RAW_TABLES}
    marts_store = store.child("analytics")
    built = build_and_test(raw, marts_store).collect()
    steps = [("load", r["table_name"], "written", r["row_count"]) for r in loaded]
    steps += [
        ("build", f"{r['check']}:{r['model']}:{r['column_name'] or ''}", r["status"], r["failures"]) for r in built
    ]
    marts_built = {r["model"] for r in built if r["status"] != "skipped"} >= set(MART_TABLES)
    report_store = store.child("reports")
    for name in ("monthly_mer", "roas_comparison", "ltv_curve"):
        if marts_built:
            written = report_store.replace(name, report_datasets(marts_store)[name])
            steps.append(("report", name, "written", written.count()))
        else:
            steps.append(("report", name, "skipped", None))
    return spark.createDataFrame(steps, "stage string, name string, status string, rows bigint")
