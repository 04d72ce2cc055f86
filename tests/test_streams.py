import datetime as dt
import time

import pytest

from starmart import schemas
from starmart.streaming import carts, inventory, web


@pytest.mark.parametrize("stream", [web.stream_event_type_counts, web.stream_session_windows, web.stream_top_products_sliding,
                                    inventory.stream_inventory_alerts, carts.stream_abandoned_carts])
def test_nothing_landed_yet_gives_no_rows(spark, tmp_path, stream):
    (tmp_path / "landing").mkdir()
    found = stream(spark, str(tmp_path / "landing"), str(tmp_path / "store"), str(tmp_path / "progress"))
    assert found.columns and found.isEmpty()


def test_an_arrival_of_several_files_counts_each_event_by_its_earliest_copy(spark, tmp_path):
    at = dt.datetime(2025, 1, 1, 12, tzinfo=dt.timezone.utc)
    names = [field.name for field in schemas.struct_type("web_events")]
    # a click made up for the test; the copy that came two days later is in the older file
    for days in (2, 0):
        click = dict(event_id="1", event_type="page_view", event_timestamp=at, received_at=at + dt.timedelta(days=days))
        (spark.createDataFrame([tuple(click.get(name) for name in names)], schemas.TABLES["web_events"])
         .coalesce(1).write.mode("append").parquet(str(tmp_path / "landing")))
        time.sleep(0.05)
    found = web.stream_event_type_counts(spark, *(str(tmp_path / name) for name in ("landing", "store", "progress")))
    assert [(row.event_type, row.events) for row in found.collect()] == [("page_view", 1)]


def test_a_view_is_kept_once_however_many_windows_hold_it(spark, tmp_path):
    at = dt.datetime(2025, 1, 1, 12, 30, tzinfo=dt.timezone.utc)
    names = [field.name for field in schemas.struct_type("web_events")]
    # clicks made up for the test: two views of one product in the same hour, then one of another product an hour later
    clicks = [dict(event_id=str(i), event_type="page_view", page_url=f"/p/{product}", event_timestamp=at + dt.timedelta(hours=hours), received_at=at)
              for i, (product, hours) in enumerate([("a", 0), ("a", 0), ("b", 1)])]
    dirs = [str(tmp_path / name) for name in ("landing", "store", "progress")]
    for arrival in (clicks[:1], clicks[1:]):
        (spark.createDataFrame([tuple(click.get(name) for name in names) for click in arrival], schemas.TABLES["web_events"])
         .write.mode("append").parquet(dirs[0]))
        found = web.stream_top_products_sliding(spark, *dirs)
    counts = {}
    for row in found.collect():
        counts.setdefault(row.window_start, []).append((row["rank"], row.product_id, row.views))
    assert len(counts) == 25
    assert sorted(counts.values()) == [[(1, "a", 2)]] + [[(1, "a", 2), (2, "b", 1)]] * 23 + [[(1, "b", 1)]]
    kept = [spark.read.parquet(str(path)).where("_present").count() for path in (tmp_path / "store" / "state").glob("*product_views/bucket=*/batch_id=1")]
    assert sum(kept) == 2
