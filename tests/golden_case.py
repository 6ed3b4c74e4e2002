"""The hand-built golden inputs, with hooks to alter them for failure cases.

All campaigns, customers, orders and amounts here are made up for the tests.
"""

from __future__ import annotations

from channelmix.operators import marts, staging

META_DDL = (
    "date_start string, campaign_id string, campaign_name string, spend double, impressions bigint, "
    "clicks bigint, purchases double, purchase_value double"
)
GOOGLE_DDL = (
    "segments_date string, campaign_id string, campaign_name string, cost_micros bigint, impressions bigint, "
    "clicks bigint, conversions double, conversions_value double"
)
ORDERS_DDL = "order_id string, customer_id string, order_date string, revenue double, utm_source string"

META = [
    ("2026-01-31", "1", "A", 100.0, 10000, 50, 3.0, 180.0),
    ("2026-01-31", "2", "B", 20.0, 2000, 10, 1.0, 60.0),
    ("2026-02-01", "1", "A", 0.0, 0, 0, 0.0, 0.0),
]
# Its campaign-day key collides with the first Meta row.
GOOGLE = [("2026-01-31", "1", "G", 50_000_000, 1000, 25, 1.5, 75.0)]
ORDERS = [
    ("O9", "C1", "2026-01-31", 40.0, "google"),
    ("O10", "C1", "2026-01-31", 60.0, " FB "),
    ("O11", "C1", "2026-02-01", 30.0, "klaviyo"),
    ("O12", "C2", "2026-01-31", 20.0, "ig"),
    ("O13", "C2", "2026-04-15", 10.0, None),
    ("O14", "C3", "2026-02-01", 80.0, "tiktok"),
    ("O15", "C4", "2026-02-02", 210.0, "meta"),
]


def build(spark, meta=META, google=GOOGLE, orders=ORDERS) -> dict:
    raw_meta = spark.createDataFrame(meta, META_DDL)
    raw_google = spark.createDataFrame(google, GOOGLE_DDL)
    raw_orders = spark.createDataFrame(orders, ORDERS_DDL)
    stage_meta = staging.stage_meta(raw_meta)
    stage_google = staging.stage_google(raw_google)
    ads = staging.union_ad_spend(stage_meta, stage_google)
    staged = staging.stage_orders(raw_orders)
    channel = marts.channel_daily(ads, staged)
    return {
        "raw_meta": raw_meta,
        "raw_google": raw_google,
        "raw_orders": raw_orders,
        "stage_meta_ads": stage_meta,
        "stage_google_ads": stage_google,
        "ads": ads,
        "orders": staged,
        "stage_shop_orders": staged,
        "channel_daily": channel,
        "blended_daily": marts.blended_daily(channel),
        "cohort_ltv": marts.cohort_ltv(staged),
    }


def land(spark, folder: str, meta=META, google=GOOGLE, orders=ORDERS) -> str:
    """Writes the golden rows as landed pages, batches and an export under folder."""
    import datetime as dt

    from channelmix import schemas

    fetched = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)
    records = [
        {
            "date_start": d, "date_stop": d, "campaign_id": c, "campaign_name": n, "spend": f"{s:.2f}",
            "impressions": str(i), "clicks": str(k),
            "actions": [{"action_type": "purchase", "value": f"{p:g}"}],
            "action_values": [{"action_type": "purchase", "value": f"{v:.2f}"}],
        }
        for d, c, n, s, i, k, p, v in meta
    ]
    page = {"page_id": 1, "account_id": "act_000000000000001", "fetched_at": fetched,
            "window_start": "2026-01-01", "window_end": "2026-04-30", "page_number": 1, "data": records,
            "next_cursor": None}
    spark.createDataFrame([page], schemas.META_PAGE).write.parquet(f"{folder}/{schemas.META_PAGES}.parquet")
    results = [
        {"segments": {"date": d}, "campaign": {"id": c, "name": n},
         "metrics": {"cost_micros": str(m), "impressions": str(i), "clicks": str(k), "conversions": f"{p:g}",
                     "conversions_value": f"{v:g}"}}
        for d, c, n, m, i, k, p, v in google
    ]
    batch = {"batch_id": 1, "customer_account": "123-456-7890", "fetched_at": fetched,
             "window_start": "2026-01-01", "window_end": "2026-04-30", "batch_number": 1, "results": results}
    spark.createDataFrame([batch], schemas.GOOGLE_BATCH).write.parquet(f"{folder}/{schemas.GOOGLE_BATCHES}.parquet")
    lines = [
        (o, c, d, f"{r:g}", u, None, None, None, "USD", "orders_export_20260501.csv", fetched)
        for o, c, d, r, u in orders
    ]
    spark.createDataFrame(lines, schemas.ORDER_EXPORT).write.parquet(f"{folder}/{schemas.SHOP_ORDERS}.parquet")
    return folder
