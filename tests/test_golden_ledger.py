"""The hand-computed golden ledger in both payout modes, and payout edge cases."""

from __future__ import annotations

from decimal import Decimal

import pytest

from dropledger.plans import deliveries as dl
from dropledger.plans import payout
from tests import builders as b

D = Decimal

# courier, year, month, orders, total, rate_avg, fee, tips, payout (month), reward (month),
# payout (order), reward (order)
GOLDEN = [
    ("c1", 2022, 7, 2, "4000.00", "3.50", "1000.00", "10.00", "200.00", "209.50", "250.00", "259.50"),
    ("c1", 2022, 8, 1, "5000.00", "5.00", "1250.00", "100.00", "500.00", "595.00", "500.00", "595.00"),
    ("c2", 2022, 7, 1, "500.00", "4.00", "125.00", "50.10", "150.00", "197.60", "150.00", "197.60"),
    ("c3", 2022, 7, 2, "4500.10", "4.50", "1125.03", "0.30", "360.01", "360.29", "375.00", "375.29"),
    ("c4", 2022, 7, 10, "3000.00", "4.90", "750.00", "10.00", "300.00", "309.50", "2000.00", "2009.50"),
]


def _orders(spark, rows=None):
    d = rows if rows is not None else b.golden_deliveries(spark)
    return dl.order_totals(dl.deduplicate_deliveries(d))


@pytest.mark.parametrize("mode", ["month", "order"])
def test_golden_ledger(spark, mode):
    out = payout.courier_monthly_payout(_orders(spark), b.golden_couriers(spark), floor_scope=mode)
    got = {
        (r.courier_id, r.settlement_year, r.settlement_month): r for r in out.collect()
    }
    assert len(got) == len(GOLDEN)
    for c, y, m, n, total, avg, fee, tips, pm, rm, po, ro in GOLDEN:
        r = got[(c, y, m)]
        assert r.courier_name == f"Courier {c[1:]}"
        assert r.orders_count == n
        assert r.orders_total_sum == D(total)
        assert r.rate_avg == D(avg)
        assert r.order_processing_fee == D(fee)
        assert r.courier_tips_sum == D(tips)
        assert r.courier_order_sum == D(pm if mode == "month" else po)
        assert r.courier_reward_sum == D(rm if mode == "month" else ro)


def test_courier_without_deliveries_gets_no_row(spark):
    out = payout.courier_monthly_payout(_orders(spark), b.golden_couriers(spark))
    assert "c5" not in {r.courier_id for r in out.collect()}


def test_unrounded_mean_picks_tier(spark):
    """26 orders rated 5 and 3 rated 4: mean 4.8966 shows as 4.90 but pays the 8% tier."""
    rows = [(f"o{i}", f"2022-07-01 {i % 24:02d}:00:{i % 60:02d}", f"d{i}", "c1", 5 if i < 26 else 4, "1000.00", "0.00")
            for i in range(29)]
    out = payout.courier_monthly_payout(_orders(spark, b.deliveries(spark, rows)), b.golden_couriers(spark)).collect()
    assert len(out) == 1
    assert out[0].rate_avg == D("4.90")
    assert out[0].courier_order_sum == D("2320.00")


def test_order_rating_is_rounded_half_up(spark):
    """One order with two deliveries rated 4 and 5: one order, rating 5, amounts summed."""
    rows = [
        ("o1", "2022-07-01 10:00:00", "d1", "c1", 4, "100.00", "1.00"),
        ("o1", "2022-07-01 10:00:00", "d2", "c1", 5, "200.00", "2.00", "2022-07-01 11:00:00"),
    ]
    got = _orders(spark, b.deliveries(spark, rows)).collect()
    assert len(got) == 1
    assert (got[0].delivery_count, got[0].rate, got[0].total_sum, got[0].tip_sum) == (2, 5, D("300.00"), D("3.00"))


def test_repeated_delivery_counts_once(spark):
    rows = [("o1", "2022-07-01 10:00:00", "d1", "c1", 4, "100.00", "1.00")] * 3
    got = _orders(spark, b.deliveries(spark, rows)).collect()
    assert [(r.delivery_count, r.total_sum) for r in got] == [(1, D("100.00"))]


def test_survivor_is_first_version(spark):
    """A delivery sent twice with another rating keeps the version first by the fixed order."""
    rows = [
        ("o1", "2022-07-01 10:00:00", "d1", "c1", 5, "100.00", "1.00"),
        ("o1", "2022-07-01 10:00:00", "d1", "c1", 3, "100.00", "1.00"),
        ("o1", "2022-07-01 10:00:00", "d1", "c1", None, "100.00", "1.00"),
    ]
    got = dl.deduplicate_deliveries(b.deliveries(spark, rows)).collect()
    assert [r.rate for r in got] == [3]


def test_per_order_never_below_monthly(spark, data_dir):
    from dropledger import jobs

    folder = f"{data_dir}/sf0.01"
    cmp = jobs.payout_mode_comparison(spark, folder)
    assert cmp.where("difference < 0").count() == 0
    assert cmp.count() > 0
