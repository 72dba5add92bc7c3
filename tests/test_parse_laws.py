"""Validation rules, failure modes and encode/parse round trips."""

import pytest
from pyspark.sql import functions as F

from spokewise import schemas
from spokewise.operators import encode, parse
from spokewise.sources import tables
from tests.conftest import data_dir


def _messages(spark, topic, values):
    rows = [(b"key", v.encode("utf-8"), topic, 0, i) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset bigint")


def test_order_payload_rules(spark):
    # Payloads made up for the test: one per validation rule.
    values = [
        "1;1;1;2021-01-01;2;1",
        "1;1;1;2021-01-01;2;1;3.0",
        "1;1;1;soon;2;1;3",
        "1;1;1;2021-01-01;2;1; 3 ;extra",
        "1;1;1;2021-01-01;;01;3",
        "1;A1;1;2021-01-01;2;1;3",
        "1;1;1;2020-02-30;2;1;3",
        "1;1;1;;2;1;3",
        "1;1;1;1/2/2021;2;1;-4",
        "1;1;1;2021-01-01 10:11:12;2;1;3",
    ]
    msgs = _messages(spark, "orders", values)
    reasons = {r.offset: r.reason for r in parse.order_rejects(msgs).collect()}
    assert reasons == {0: "too_short", 1: "bad_quantity", 2: "bad_date", 5: "bad_order_id", 6: "bad_date"}
    good = parse.parse_orders(msgs, on_error="drop").orderBy("quantity").collect()
    assert [r.quantity for r in good] == [-4, 3, 3, 3, 3]
    assert str(good[0].order_ts) == "2021-01-02 00:00:00"
    blank = [r for r in good if r.order_ts is None]
    assert len(blank) == 1 and blank[0].order_date is None and blank[0].order_year is None
    padded = [r for r in good if r.product_id == "01"]
    assert len(padded) == 1 and padded[0].customer_id == ""


def test_fail_mode_raises_on_first_invalid_payload(spark):
    # Payloads made up for the test.
    msgs = _messages(spark, "orders", ["1;1;1;2021-01-01;2;1;3", "1;1;1;soon;2;1;3"])
    with pytest.raises(Exception, match="bad_date"):
        parse.parse_orders(msgs).collect()


def test_price_and_coordinate_rules(spark):
    # Payloads made up for the test.
    products = _messages(
        spark, "bikes",
        ["1;A;Road;Race;Carbon;1000", "2;B;Road;;;250.555", "3;C;Road;Race;Carbon;n/a",
         "4;D;Road;Race;Carbon;1.299,00", "5;E;Road;Race;Carbon", "6;F;Road;Race;Carbon; 7 "],
    )
    got = {r.product_id: r.price for r in parse.parse_products(products, on_error="drop").collect()}
    assert {k: str(v) for k, v in got.items()} == {"1": "1000.00", "2": "250.56", "6": "7.00"}
    rejects = {r.offset: r.reason for r in parse.product_rejects(products).collect()}
    assert rejects == {2: "bad_price", 3: "bad_price", 4: "too_short"}
    shops = _messages(
        spark, "bikeshops",
        ["1;N;C;AA;45,5;-73,25", "2;S;C;BB;25.125;-80.75", "3;X;C;CC;;", "4;Y;C;DD;n/a;1", "5;Z;C;EE;1;n/a"],
    )
    got = {r.shop_id: (r.latitude, r.longitude) for r in parse.parse_shops(shops, on_error="drop").collect()}
    assert got == {"1": (45.5, -73.25), "2": (25.125, -80.75), "3": (None, None)}
    rejects = {r.offset: r.reason for r in parse.shop_rejects(shops).collect()}
    assert rejects == {3: "bad_latitude", 4: "bad_longitude"}


def _bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_encode_then_parse_is_identity(spark, folder):
    path = data_dir(folder)
    lines = tables.order_lines(spark, path).where(
        F.col("order_ts").isNull() | (F.date_trunc("second", "order_ts") == F.col("order_ts"))
    )
    back = parse.parse_orders(encode.encode_orders(lines))
    cols = [f.name for f in schemas.ORDER_LINES.fields]
    assert _bag(back.select(*cols)) == _bag(lines.select(*cols))

    shops = tables.bike_shops(spark, path)
    assert _bag(parse.parse_shops(encode.encode_shops(shops))) == _bag(shops)

    catalog = tables.bike_catalog(spark, path)
    priced = catalog.where(F.col("price").isNotNull()).select(
        "product_id", "model", "category1",
        F.coalesce("category2", F.lit("")).alias("category2"),
        F.coalesce("frame", F.lit("")).alias("frame"), "price",
    )
    encoded = encode.encode_products(catalog)
    assert _bag(parse.parse_products(encoded, on_error="drop")) == _bag(priced)
    rejects = parse.product_rejects(encoded.withColumn("partition", F.lit(0)).withColumn("offset", F.lit(0)))
    assert rejects.count() == catalog.where(F.col("price").isNull()).count()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_valid_plus_rejects_is_everything(spark, folder):
    msgs = tables.topic_messages(spark, data_dir(folder))
    for topic, good, bad in [
        ("orders", parse.parse_orders, parse.order_rejects),
        ("bikes", parse.parse_products, parse.product_rejects),
        ("bikeshops", parse.parse_shops, parse.shop_rejects),
    ]:
        routed = parse.route_by_topic(msgs, topic)
        assert good(routed, on_error="drop").count() + bad(routed).count() == routed.count()


def test_date_shapes_are_a_parameter(spark):
    from spokewise.functions.dates import DATE_SHAPES

    # Payloads made up for the test: a day-first date is rejected unless a
    # day-first shape is added.
    msgs = _messages(spark, "orders", ["1;1;1;31.12.2021;2;1;3", "1;1;1;2021-12-30;2;1;3"])
    assert [r.reason for r in parse.order_rejects(msgs).collect()] == ["bad_date"]
    day_first = (r"^([0-9]{2})\.([0-9]{2})\.([0-9]{4})$", (3, 2, 1, 0, 0, 0))
    rows = parse.parse_orders(msgs, date_shapes=DATE_SHAPES + (day_first,)).orderBy("order_ts").collect()
    assert [str(r.order_date) for r in rows] == ["2021-12-30", "2021-12-31"]
