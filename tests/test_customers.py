"""Customer and data-quality jobs against independent DuckDB SQL over the same extracts."""

import datetime as dt
from pathlib import Path

import pytest

from salesmart.operators.customers import customer_lifecycle
from salesmart.plans import customers, quality, sales
from salesmart.session import run_database
from salesmart.sources.tables import Tables
from tests.oracle import assert_matches

PLANS = Path(customers.__file__).parent
JOBS = {
    "customer_order_events": customers, "employee_primary_role": customers, "customer_lifecycle": customers,
    "monthly_visits": customers, "customer_base": customers, "transfer_type": customers,
    "sticky_customers": customers, "owner_attributed_sales": customers, "customer_portrait": customers,
    "new_customer_retention": customers, "registration_funnel": customers,
    "duplicate_row_report": quality, "customer_current_state": quality, "order_current_state": quality,
    "order_intake_validation": quality, "delivery_location_extract": quality,
}


def test_customer_report_shape(spark, sf01):
    df = customers.customer_report(spark, sf01)
    assert len(df.columns) == 47
    rows = df.collect()
    assert rows, "labelled customers expected"
    assert len({r.store_id for r in rows}) == len(rows)
    assert all(r.label is not None for r in rows)


@pytest.mark.parametrize("scale", ["sf01", "odd"])
def test_customer_report_agrees_with_the_reports_it_joins(spark, request, scale):
    folder = request.getfixturevalue(scale)
    t = Tables(spark, folder)
    report = {r.store_id: r for r in customers.customer_report(spark, folder).collect()}
    owners = {r.serviceman_id: r for r in customers.ops.accountable_owners(t.employees, t.roles).collect()}
    base = {r.store_id: r for r in customers.customer_base(spark, folder).collect()}
    labels = {r.store_id: r.label for r in customers.customer_lifecycle(spark, folder).collect() if r.label}
    homes = {r.id: r.dc_id for r in customers.current_stores(t, "dc_id").collect()}
    accountable = {i for i, r in base.items() if (o := owners.get(r.serviceman_id))
                   and (o.anywhere or o.at_home and o.owner_dc_id == homes[i])}
    assert set(report) == accountable & set(labels)
    booked = {r.store_id: (r.sales, r.profit, r.margin) for r in customers.owner_attributed_sales(spark, folder).collect()}
    loyal = {r.store_id: r.sticky for r in customers.sticky_customers(spark, folder).collect()}
    for i, r in report.items():
        assert (r.label, r.serviceman_id, r.tags) == (labels[i], base[i].serviceman_id, base[i].tags)
        assert (r.owner_sales, r.owner_profit, r.owner_margin) == booked.get(i, (None, None, None))
        assert r.sticky == loyal.get(i)
        assert sum(r[f"sales_{k}"] or 0 for k in range(1, 10)) == (r.sales or 0)


def test_lifecycle_takes_the_rep_of_the_months_order_even_if_unknown(spark):
    # Made-up customer: an order without a rep in June after one of rep 5 in May.
    day = dt.datetime(2026, 5, 1)
    events = spark.createDataFrame(
        [(1, day, 5, dt.datetime(2026, 6, 20), None, dt.datetime(2026, 6, 20), None, 95)],
        "store_id long, month_before_order_time timestamp_ntz, month_before_serviceman_id long, "
        "month_first_order_time timestamp_ntz, month_first_serviceman_id long, month_last_order_time timestamp_ntz, "
        "month_last_serviceman_id long, interval_days int")
    staff = spark.createDataFrame([(5, [3])], "id long, role_ids array<long>")
    row = customer_lifecycle(events, staff, dt.date(2026, 6, 30)).first()
    assert (row.label, row.first_serviceman_id, row.last_serviceman_id) == ("won_back_90", None, None)


@pytest.mark.parametrize("scale", ["sf01", "odd"])
def test_owner_portfolio_adds_up_its_parts(spark, request, scale):
    folder = request.getfixturevalue(scale)
    t = Tables(spark, folder)
    names = {r.id: r.name for r in t.roles.collect()}
    staff = {e.id: (e.dc_id, sorted({names[i] for i in e.role_ids if i in names})) for e in t.employees.collect()}
    branch = {r.id: r.dc_id for r in t.stores.orderBy("updated_at").collect()}
    label = {r.store_id: r.label for r in customers.customer_lifecycle(spark, folder).collect()}
    priced = {r.store_id for r in sales.pricing_coverage(spark, folder).collect()}
    booked = {r.store_id: r for r in customers.owner_attributed_sales(spark, folder).collect()}
    visits = {(r.serviceman_id, r.data_id): r.visit_num for r in customers.monthly_visits(spark, folder).collect()
              if r.visit_month == dt.date(2026, 6, 1)}
    want = {}
    for c in customers.customer_base(spark, folder).collect():
        home, held = staff[c.serviceman_id]
        anywhere = any("KA经理-自营" in n or "KA专员-自营" in n for n in held)
        leads = any("营业部经理" in n or "营业部主管" in n for n in held)
        if not (anywhere or (leads and home == branch[c.store_id])):
            continue
        row = want.setdefault(c.serviceman_id, [c.serviceman_name, ",".join(held), 0, 0, 0, 0, 0, 0, 0])
        kind = label.get(c.store_id) or ""
        parts = (1, kind.startswith(("first", "won")), kind.startswith("lapsed"), c.store_id in priced,
                 booked[c.store_id].sales or 0, booked[c.store_id].profit or 0,
                 visits.get((c.serviceman_id, c.store_id), 0))
        row[2:] = [a + b for a, b in zip(row[2:], parts)]
    got = {r[0]: list(r[1:]) for r in customers.owner_portfolio_report(spark, folder).collect()}
    assert want and got == want


def test_intake_splits_orders_and_keeps_unreadable_locations(spark, sf001):
    db = run_database(spark, "intake")
    for _ in range(2):                                              # a second run replaces the first
        bad = quality.order_intake_validation(spark, sf001, db)
        places = quality.delivery_location_extract(spark, sf001, db)
    t = Tables(spark, sf001)
    versions = t.shop_orders.select("id", "updated_at").distinct().count()
    assert bad.count() == spark.table(f"{db}.rejected_orders").filter("reason IS NOT NULL").count() > 0
    assert spark.table(f"{db}.accepted_orders").count() == versions - bad.count()
    assert spark.table(f"{db}.accepted_orders").columns == t.shop_orders.columns
    texts = {r.id: r.location_detail for r in t.delivery_receipts.collect()}
    kept = {r.id: r.location_detail for r in spark.table(f"{db}.unreadable_locations").collect()}
    assert kept == {r.id: texts[r.id] for r in places.collect() if not r.valid}
