"""Predicted catalog categories: held-out accuracy, and a catalog that changes only where it had gaps."""

from kirana.plans import categories
from kirana.sources.tables import CATALOG_LISTINGS, read_table


def test_held_out_categories_are_found_and_only_gaps_are_filled(spark, odd_dir, scratch):
    got = categories.predict_missing_categories(spark, odd_dir, scratch).toPandas().set_index("line_no").predicted_category
    before, after = [read_table(spark, d, "catalog_listings").toPandas().set_index("line_no").sort_index()
                     for d in (odd_dir, scratch)]
    key = before.category.str.strip().str.lower().replace("", None)
    held_out = key[key.notna() & (key.index % 5 == 0)]
    assert set(got.index) == set(held_out.index) | set(key[key.isna()].index) and got.notna().all() and got.index.is_unique
    assert (got[held_out.index] == held_out).mean() >= 0.95
    assert after.category[key.notna()].equals(before.category[key.notna()])
    assert (after.category[key.isna()] == got[key[key.isna()].index]).all()
    assert after.drop(columns="category").equals(before.drop(columns="category"))


def test_nothing_to_learn_from_gives_no_category(spark, scratch):
    row = (1, None, None, None, None, " ", None, None, None, None, None, None)
    spark.createDataFrame([row], CATALOG_LISTINGS).write.parquet(f"{scratch}/in/catalog_listings.parquet")
    got = categories.predict_missing_categories(spark, f"{scratch}/in", f"{scratch}/out").collect()
    assert [tuple(r) for r in got] == [(1, None)]
