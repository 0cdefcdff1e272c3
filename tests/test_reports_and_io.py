"""Report views on a hand-built answer; publishing, CSV loading, landing routing and streams."""

from __future__ import annotations

import json
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from emporium.plans import reports
from emporium.plans.answers import Q1_SCHEMA
from emporium.sources import csv_files, landing, sinks
from emporium.sources.schemas import ORDER_HEADERS, ORDER_UNITS, REVIEWS
from emporium.streaming import daily_revenue, landing_ingest

D = Decimal


@pytest.fixture()
def answer(spark):
    return spark.createDataFrame([
        ("AA", 2017, "January", D("100.125")),
        ("AA", 2018, "January", D("50.00")),
        ("BB", 2017, "January", D("10.00")),
        (" AA", 2018, "March", D("-5.00")),  # padded state: a distinct value until stripped
        (None, 2018, "March", D("7.00")),  # null state
        ("BB", 2016, "December", D("1234.50")),
    ], Q1_SCHEMA)


def test_year_pivot_fills_gaps_and_rounds_half_up(answer):
    rows = {r.month: r for r in reports.revenue_year_pivot(answer, years=[2016, 2017, 2018]).collect()}
    assert set(rows) == {"January", "March", "December"}
    assert (rows["January"]["2016"], rows["January"]["2017"], rows["January"]["2018"]) == (0.0, 110.13, 50.0)
    assert rows["March"]["2018"] == 2.0 and rows["December"].month_number == 12


def test_month_mean_and_sum(answer):
    mean = {r.month: (r.revenue, r.formatted_revenue) for r in reports.revenue_month_mean(answer).collect()}
    assert mean["January"] == (53.38, "$53.38")
    assert mean["March"] == (-5.0, "$-5.00")
    total = {r.month: r.revenue for r in reports.revenue_month_sum(answer, state="AA").collect()}
    assert total == {"January": 150.13}
    assert reports.revenue_month_sum(answer, state="ZZ").count() == 0


def test_facets_strip_then_dedupe(answer):
    facets = [(r.facet, r.value, r.position) for r in reports.filter_facets(answer).orderBy("facet", "position").collect()]
    assert [f for f in facets if f[0] == "state"] == [("state", "AA", 1), ("state", "BB", 2)]
    assert [f[1] for f in facets if f[0] == "month"] == ["December", "January", "March"]
    assert [f[1] for f in facets if f[0] == "year"] == ["2016", "2017", "2018"]


def test_summary_and_payload(answer):
    s = reports.answer_summary(answer).first()
    assert (s.min_year, s.max_year, s.total_records, s.unique_years_count, s.unique_states_count) == ("2016", "2018", 6, 3, 3)
    assert s.total_revenue == pytest.approx(1396.63)
    payload = {r.view: json.loads(r.payload) for r in reports.report_payload_json(answer).collect()}
    assert payload["year_comparison"]["years"] == ["2016", "2017", "2018"]
    assert [d["month"] for d in payload["single_view"]["data"]] == ["January", "March", "December"]
    assert payload["single_view"]["state"] is None


def test_publish_makes_runs_visible_only_when_complete(spark):
    root = tempfile.mkdtemp(prefix="emporium-publish-")
    df = spark.range(5).withColumnRenamed("id", "x")
    first, counts = sinks.publish(spark, root, {"a": df, "b": df.limit(2)})
    assert counts == {"a": 5, "b": 2}
    assert sinks.latest_run(spark, root) == first
    # A run that stopped before its marker stays invisible.
    sinks.write_parquet(df.limit(1), sinks.run_path(root, "99999999T999999999999-unfinished", "a"))
    assert sinks.latest_run(spark, root) == first
    second, _ = sinks.publish(spark, root, {"a": df.limit(3), "b": df})
    assert sinks.latest_run(spark, root) == second
    assert sinks.read_published(spark, root, "a").count() == 3


def test_csv_loader_keeps_text_and_quarantines(spark):
    folder = tempfile.mkdtemp(prefix="emporium-csv-")
    # Made-up review rows for the test, with a multi-line message, padding, accents and emoji.
    text = ("\ufeffreview_id,order_id,review_score,review_comment_title,review_comment_message,"
            "review_creation_date,review_answer_timestamp\n"
            'r1,o1,5,,"  Great\nproduct ção 😀 ",2018-01-01 00:00:00,2018-01-02 10:00:00\n'
            'r2,o2,five,,bad score,2018-01-01 00:00:00,2018-01-02 10:00:00\n'
            'r3,o3,3,"Title, with comma",,not a time,2018-01-02 10:00:00\n'
            'r4,o4,,,,2018-01-03 00:00:00,2018-01-04 10:00:00\n')
    with open(os.path.join(folder, "reviews_1.csv"), "w", encoding="utf-8") as fh:
        fh.write(text)
    quarantine = os.path.join(folder, "_quarantine")
    good = csv_files.load_csv(spark, os.path.join(folder, "*.csv"), REVIEWS, quarantine)
    assert good.columns == [f.name for f in REVIEWS.fields]
    rows = {r.review_id: r for r in good.collect()}
    assert set(rows) == {"r1", "r4"}
    assert rows["r1"].review_comment_message == "  Great\nproduct ção 😀 "
    assert rows["r1"].review_comment_title is None and rows["r4"].review_score is None
    bad = spark.read.parquet(quarantine).collect()
    assert sorted(r.review_id for r in bad) == ["r2", "r3"]
    assert all(r.source_file.endswith("reviews_1.csv") for r in bad)


def _write(folder, files):
    for name, text in files.items():
        os.makedirs(os.path.dirname(os.path.join(folder, name)), exist_ok=True)
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            fh.write(text)


@pytest.mark.parametrize("multi_line", [False, True])
def test_csv_files_are_bound_by_their_own_header(spark, multi_line):
    from emporium.sources.schemas import MERCHANTS, PAYMENTS

    folder = tempfile.mkdtemp(prefix="emporium-headers-")
    # Made-up seller files for the test: other column orders, a short and an overlong record, no content.
    _write(folder, {
        "a.csv": "seller_id,seller_zip_code_prefix,seller_city,seller_state\ns1,01234,x,AA\ns2,1,x\ns3,1,x,AA,more\n",
        "b c.csv": "seller_state,seller_city,seller_id\nBB,y,s4\n",
        "empty.csv": ""})
    good, bad = csv_files.split_typed(csv_files.read_text_csv(spark, f"{folder}/*.csv", multi_line), MERCHANTS)
    assert good.count() == 2
    assert sorted(map(tuple, good.collect())) == [("s1", "01234", "x", "AA"), ("s4", None, "y", "BB")]
    assert sorted(r.malformed_record for r in bad.collect()) == ["s2,1,x", "s3,1,x,AA,more"]
    _write(folder, {"money/p.csv": "order_id,payment_value\no1,12.34\no2,12.345\no3,12.3400\no4,\n"})
    good, bad = csv_files.split_typed(csv_files.read_text_csv(spark, f"{folder}/money", multi_line), PAYMENTS)
    assert sorted(r.order_id for r in good.collect()) == ["o1", "o3", "o4"]
    assert [r.payment_value for r in bad.collect()] == ["12.345"]


def test_landing_lists_every_file_and_takes_more_tables(spark):
    folder = tempfile.mkdtemp(prefix="emporium-landing-")
    _write(folder, {"a/shop_payments_x.csv": "order_id,payment_value\no1,2.50\n", "_b/.hidden": "x",
                    "shop_reviews_x.csv": "review_id,review_comment_message\nr1,\"two\nlines\"\n", "nothing.csv": ""})
    tokens = landing.table_tokens(["payments", "reviews"])
    listed = {os.path.basename(r.path): (r.length, r.routed) for r in landing.landing_file_routing(spark, folder, tokens).collect()}
    assert listed.pop("shop_payments_x.csv")[1] and listed.pop("shop_reviews_x.csv")[1]
    assert listed == {".hidden": (1, False), "nothing.csv": (0, False)}
    with pytest.raises(FileNotFoundError, match="buyers, category_names, merchants"):
        landing.landing_file_routing(spark, folder)

    from emporium.plans.warehouse import read_landing
    frames, rejected = read_landing(spark, folder, ("payments", "reviews"))
    assert frames["payments"].first().payment_value == D("2.50")
    assert frames["reviews"].first().review_comment_message == "two\nlines" and rejected.isEmpty()


def test_landing_routing(spark):
    folder = tempfile.mkdtemp(prefix="emporium-landing-")
    files = {"a/shop_orderheaders_dataset.csv": "x\n1\n", "a/b/shop_orderunits_dataset.csv": "x\n1\n",
             "a/b/shop_orderunits_dataset_2.csv": "x\n2\n", "shop_buyers_dataset.csv": "x\n",
             "c/shop_merchants_dataset.csv": "x\n", "shop_products_dataset.csv": "x\n",
             "d/e/f/shop_categorynames_dataset.csv": "x\n", "notes.txt": "n", "orders.csv": "x\n",
             "shop_unknown_dataset.csv": "x\n"}
    for rel, body in files.items():
        path = os.path.join(folder, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w") as fh:
            fh.write(body)
    os.makedirs(os.path.join(folder, "empty_marker"))
    routed = {os.path.relpath(r.path.replace("file:", ""), folder): r for r in landing.landing_file_routing(spark, folder).collect()}
    assert set(routed) == set(files)
    assert routed["notes.txt"].token is None and routed["orders.csv"].token is None
    assert routed["shop_unknown_dataset.csv"].token == "unknown" and routed["shop_unknown_dataset.csv"].routed is False
    assert routed["a/b/shop_orderunits_dataset_2.csv"].routed is True
    assert routed["a/shop_orderheaders_dataset.csv"].length == 4
    os.remove(os.path.join(folder, "shop_buyers_dataset.csv"))
    with pytest.raises(FileNotFoundError, match="buyers"):
        landing.landing_file_routing(spark, folder)
    with pytest.raises(FileNotFoundError):
        landing.landing_file_routing(spark, tempfile.mkdtemp(prefix="emporium-empty-"))


def _headers(spark):
    import datetime as dt
    t = dt.datetime(2017, 5, 1, 9, 0)
    return spark.createDataFrame([
        ("o1", "c1", "delivered", t, None, None, None, t),
        ("o2", "c2", "canceled", t, None, None, None, t),
        ("o3", "c3", "shipped", dt.datetime(2017, 6, 2, 9, 0), None, None, None, t),
    ], ORDER_HEADERS)


def test_daily_revenue_stream_survives_restart(spark):
    import datetime as dt
    base = tempfile.mkdtemp(prefix="emporium-stream-")
    landing_dir, state = os.path.join(base, "landing"), os.path.join(base, "state")
    t = dt.datetime(2017, 5, 1)

    def u(oid, item, price):
        return (oid, item, "p", "s", t, D(price), D("1.00"))

    batches = [[u("o1", 1, "10.00"), u("o2", 1, "5.00")],
               [u("o1", 1, "10.00"), u("o3", 1, "3.00"), u("ox", 1, "9.00")],  # a repeat and an unknown order
               [u("o1", 2, "20.00")]]
    headers = _headers(spark)
    for run in ([0, 1], [2]):
        for i in run:
            spark.createDataFrame(batches[i], ORDER_UNITS).coalesce(1).write.parquet(os.path.join(landing_dir, f"b{i}"))
        stream = spark.readStream.schema(ORDER_UNITS).option("maxFilesPerTrigger", 1) \
            .option("recursiveFileLookup", "true").parquet(landing_dir)
        q = daily_revenue.start_daily_revenue(stream, headers, state)
        q.awaitTermination()
    got = {r.order_date: (r.orders, r.units, r.revenue) for r in daily_revenue.daily_revenue_result(spark, state).collect()}
    assert got == {dt.date(2017, 5, 1): (1, 2, D("32.00")), dt.date(2017, 6, 2): (1, 1, D("4.00"))}


def test_landing_ingest_dedupes_and_quarantines(spark):
    base = tempfile.mkdtemp(prefix="emporium-ingest-")
    landing_dir, state = os.path.join(base, "landing"), os.path.join(base, "state")
    os.makedirs(landing_dir)
    head = ",".join(f.name for f in ORDER_HEADERS.fields)
    # Made-up order header files for the test: a repeat across files and two malformed rows.
    files = [
        f"{head}\no1,c1,delivered,2017-05-01 09:00:00,,,,2017-05-10 00:00:00\n",
        f"{head}\no2,c2,shipped,2017-06-01 09:00:00,,,,2017-06-10 00:00:00\no1,c1,delivered,2017-05-01 09:00:00,,,,2017-05-10 00:00:00\n",
        f"{head}\no3,c3,delivered,yesterday,,,,2017-06-10 00:00:00\n,c4,delivered,2017-06-01 09:00:00,,,,2017-06-10 00:00:00\n",
        "customer_id,order_id\nc5,o5\n",  # columns in another order
    ]
    for run in ([0, 1], [2, 3]):
        for i in run:
            with open(os.path.join(landing_dir, f"orders_{i}.csv"), "w") as fh:
                fh.write(files[i])
        landing_ingest.start_landing_ingest(spark, landing_dir, state).awaitTermination()
    orders = landing_ingest.ingested_orders(spark, state)
    assert sorted((r.order_id, r.customer_id) for r in orders.collect()) == [("o1", "c1"), ("o2", "c2"), ("o5", "c5")]
    assert [f.dataType for f in orders.schema.fields] == [f.dataType for f in ORDER_HEADERS.fields]
    assert landing_ingest.quarantined_rows(spark, state).count() == 2


def test_refresh_rejects_conflicting_keys_and_publishes_six_tables(spark, sf0001):
    from emporium.plans import warehouse
    from emporium.sources.tables import read_table

    out = tempfile.mkdtemp(prefix="emporium-star-")
    counts = {r.table_name: r.row_count for r in warehouse.refresh_warehouse(spark, sf0001, out).collect()}
    assert set(counts) == set(warehouse.STAR_TABLES) and counts["date_dim"] == 1096
    star = warehouse.read_star(spark, out)
    assert star["facttable"].count() == counts["facttable"]
    again = {r.table_name: r.row_count for r in warehouse.refresh_warehouse(spark, sf0001, out).collect()}
    assert again == counts
    keys = {r.order_item_key for r in warehouse.read_star(spark, out)["facttable"].collect()}
    assert keys == {r.order_item_key for r in star["facttable"].collect()}
    # Two different rows under one seller_id: made up to break the key promise.
    raw = tempfile.mkdtemp(prefix="emporium-raw-")
    merchants = read_table(spark, sf0001, "merchants")
    clash = merchants.limit(1).withColumn("seller_city", F.lit(None).cast("string"))
    for name in ("order_headers", "order_units", "buyers", "products", "category_names"):
        read_table(spark, sf0001, name).write.parquet(f"{raw}/{name}.parquet")
    merchants.unionByName(merchants).unionByName(clash).write.parquet(f"{raw}/merchants.parquet")
    with pytest.raises(ValueError, match="not unique in: sellers_dim$"):
        warehouse.refresh_warehouse(spark, raw, f"{raw}/star")


def test_rebuild_names_every_missing_table(spark, sf0001):
    from emporium.plans import warehouse
    from emporium.sources.tables import read_table

    raw = tempfile.mkdtemp(prefix="emporium-raw-")
    for name in ("order_headers", "order_units", "buyers", "products"):
        read_table(spark, sf0001, name).write.parquet(f"{raw}/{name}.parquet")
    with pytest.raises(ValueError, match="category_names, merchants$"):
        warehouse.refresh_warehouse(spark, raw, f"{raw}/star")


def test_answer_job_replaces_its_answers(spark, sf0001):
    from emporium.plans import answers, warehouse

    out = tempfile.mkdtemp(prefix="emporium-answers-")
    warehouse.refresh_warehouse(spark, sf0001, f"{out}/star")
    first = answers.kpi_answers(spark, f"{out}/star", out).collect()
    q1 = sorted(map(str, answers.read_q1_answer(spark, out).collect()))
    assert answers.kpi_answers(spark, f"{out}/star", out).collect() == first
    assert sorted(map(str, answers.read_q1_answer(spark, out).collect())) == q1
    assert {r.answer: r.row_count for r in first} == {
        "Q1": len(q1), "Q2": 2, "Q3": answers.read_q3_answer(spark, out).count()}
    assert sorted(os.listdir(f"{out}/business_answer")) == ["Q1", "Q3"]


def test_rebuild_names_empty_inputs(spark, sf0001):
    from emporium.plans import warehouse
    from emporium.sources.tables import read_table

    frames = {"products": read_table(spark, sf0001, "products").limit(0),
              "order_units": read_table(spark, sf0001, "order_units").limit(0),
              "merchants": read_table(spark, sf0001, "merchants")}
    with pytest.raises(ValueError, match="order_units, products"):
        warehouse.check_inputs(frames, warehouse.DIMENSION_KEYS)


def test_report_payload_published_as_json_lines(spark, answer):
    out = tempfile.mkdtemp(prefix="emporium-payload-")
    run_id = reports.store_report_payload(spark, answer, out, state="AA")
    lines = [json.loads(r.value) for r in spark.read.text(sinks.run_path(out, run_id, "report_payload")).collect()]
    assert sorted(d["type"] for d in lines) == ["single_view", "year_comparison"]
    single = next(d for d in lines if d["type"] == "single_view")
    assert single["state"] == "AA" and single["data"] == [{"month": "January", "revenue": 150.13, "formatted_revenue": "$150.13"}]


def test_replayed_batches_add_nothing(spark):
    import datetime as dt

    base = tempfile.mkdtemp(prefix="emporium-replay-")
    t = dt.datetime(2017, 5, 1)
    batch = spark.createDataFrame([("o1", 1, "p", "s", t, D("10.00"), D("1.00")),
                                   ("o3", 1, "p", "s", t, D("3.00"), D("1.00"))], ORDER_UNITS)
    orders = daily_revenue.sales_orders(_headers(spark))
    for attempt in range(2):  # the same batch id delivered twice, as after a restart
        daily_revenue.process_batch(batch, 0, orders, f"{base}/unit_ledger", f"{base}/daily_result")
    assert spark.read.parquet(f"{base}/unit_ledger").count() == 2
    # A later batch repeats a unit and brings another one of a known order.
    more = spark.createDataFrame([("o1", 1, "p", "s", t, D("10.00"), D("1.00")),
                                  ("o1", 2, "p", "s", t, D("5.00"), D("1.00"))], ORDER_UNITS)
    for attempt in range(2):
        daily_revenue.process_batch(more, 1, orders, f"{base}/unit_ledger", f"{base}/daily_result")
    got = {(r.order_date, r.orders, r.units, r.revenue) for r in daily_revenue.daily_revenue_result(spark, base).collect()}
    assert got == {(dt.date(2017, 5, 1), 1, 2, D("17.00")), (dt.date(2017, 6, 2), 1, 1, D("4.00"))}

    # Made-up order rows for the test, one without a valid time.
    _write(base, {"orders.csv": "order_id,order_purchase_timestamp\no9,2017-05-01 09:00:00\no8,noon\n"})
    files = spark.createDataFrame([(f"{base}/orders.csv",)], "path string")
    for attempt in range(2):
        landing_ingest.process_files(files, 0, f"{base}/orders", f"{base}/quarantine")
    assert spark.read.parquet(f"{base}/orders").count() == 1
    assert spark.read.parquet(f"{base}/quarantine").count() == 1


def test_csv_output_keeps_text_as_it_is(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="emporium-csv-"), "text")
    rows = [(1, " AV "), (2, ""), (3, None), (4, 'a "b", c')]
    sinks.write_csv(spark.createDataFrame(rows, "id int, state string"), out)
    assert sorted(map(tuple, sinks.read_csv(spark, out, "id int, state string").collect())) == rows


def test_only_lower_case_csv_names_are_routed(spark):
    files = spark.createDataFrame([("x/shop_buyers_dataset.CSV", 1), ("x/shop_buyers_dataset.csv", 1)], "path string, length long")
    assert {r.path[-3:]: r.token for r in landing.route_files(files).collect()} == {"CSV": None, "csv": "buyers"}
