"""Abandoned carts while events arrive: reports, withdrawals, repeats and a restart."""

import datetime as dt

from starmart import schemas
from starmart.plans.store import Store
from starmart.streaming import carts

START = dt.datetime(2025, 1, 1, 12, tzinfo=dt.timezone.utc)


def test_reports_and_withdrawals(spark, tmp_path):
    landing, store, progress = (str(tmp_path / name) for name in ("landing", "store", "progress"))
    names = spark.createDataFrame([], schemas.TABLES["web_events"]).columns

    def arrive(*events):
        """Land clicks made up for the test: event_id, customer, session, type, hours after the start."""
        number = arrive.files = getattr(arrive, "files", 0) + 1
        rows = [dict(event_id=i, customer_id=c, session_id=s, event_type=kind, event_timestamp=START + dt.timedelta(hours=hours),
                     received_at=START + dt.timedelta(days=30 + number)) for i, c, s, kind, hours in events]
        (spark.createDataFrame([tuple(row.get(name) for name in names) for row in rows], schemas.TABLES["web_events"])
         .coalesce(1).write.mode("append").parquet(landing))
        found = carts.stream_abandoned_carts(spark, landing, store, progress).collect()
        return {(r.customer_id, r.session_id): (r.last_added_at.timestamp() - START.timestamp(), r.items_added) for r in found}

    assert arrive(("1", "a", "s", "add_to_cart", 0), ("2", "a", "s", " Add_To_Cart", 1), ("3", "b", "t", "add_to_cart", 1),
                  ("4", "c", "u", "add_to_cart", 2), ("5", None, "u", "add_to_cart", 0), ("6", "d", None, "add_to_cart", 0)) == {}
    # exactly a day later is not over yet, and a purchase then still counts
    assert arrive(("7", "b", None, "PURCHASE", 25), ("1", "a", "s", "add_to_cart", 0)) == {}
    # time passes through an anonymous event alone
    assert arrive(("8", None, None, "page_view", 26.5)) == {("a", "s"): (3600, 2), ("c", "u"): (7200, 1)}
    # late events: a purchase clears one cart, an addition moves the other
    assert arrive(("9", "a", "z", "purchase", 1), ("10", "c", "u", "add_to_cart", 3)) == {}
    assert arrive(("11", "c", "u", "add_to_cart", 1), ("12", "e", "v", "page_view", 28)) == {("c", "u"): (10800, 3)}
    log = Store(spark, store).read(carts.REPORTS)
    assert sorted((r.customer_id, r.abandoned) for r in log.collect()) == [("a", False), ("a", True), ("c", False), ("c", True), ("c", True)]
