"""Test that the star schema preserves its input rows and has valid surrogate keys."""

import pytest

from tests.comparison import assert_matches_sql, assert_same_rows
from tests.samples import SHOP_LINES, build_line_model
from tillbook.errors import StoreError
from tillbook.plans import jobs, star
from tillbook.plans.sql import CUSTOMER_DIMENSION
from tillbook.schema import LINE_COLUMNS
from tillbook.storage.versions import Change


@pytest.fixture(scope="module")
def colliding_star(spark, tmp_path_factory):
    """Build a star schema with a 1-bit hash so that most dimension members have hash collisions."""
    return star.build_star_model(
        build_line_model(spark, SHOP_LINES),
        str(tmp_path_factory.mktemp("star")),
        hash_bits=1,
    )


@pytest.mark.parametrize("tables", ["awkward_data", "empty_data"])
def test_customer_dimension_matches_sql_and_has_unique_keys(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    customers = jobs.build_star_model(spark, data_dir)
    assert_matches_sql(customers.drop("customer_key"), CUSTOMER_DIMENSION, data_dir)
    assert (
        customers.select("customer_key").dropna().distinct().count()
        == customers.count()
    )


def test_star_join_reconstructs_input_despite_hash_collisions(colliding_star):
    joined = colliding_star.read(star.FACT_TABLE)
    for dimension, (join_key, _) in star.DIMENSIONS.items():
        joined = joined.join(colliding_star.read(dimension), join_key)
    assert_same_rows(joined.select(*LINE_COLUMNS), SHOP_LINES)
    assert colliding_star.read("dim_date").count() == 30


@pytest.mark.parametrize(
    ("table", "damage", "message"),
    [
        (
            "dim_country",
            lambda df: df.filter("country <> 'UK'"),
            "0 rows in dim_country",
        ),
        ("dim_product", lambda df: df.union(df), "2 rows in dim_product"),
        (star.FACT_TABLE, lambda df: df.filter("invoice <> 'ADJ1'"), "8 facts"),
    ],
)
def test_verification_detects_missing_or_duplicate_rows(
    spark, colliding_star, table, damage, message
):
    change = Change(spark, colliding_star.root)
    change.create(table, damage(change.read(table)))
    with pytest.raises(StoreError, match=message):
        star.verify_star_model(change, build_line_model(spark, SHOP_LINES))
