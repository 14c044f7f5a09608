"""Food catalogue jobs: subgroup extract and group profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableprep.operators.aggregates import spelling_variants
from tableprep.operators.misspellings import one_error_apart
from tableprep.operators.shape import filter_equals, select_as
from tableprep.plans.sql_fragments import normalised_sql
from tableprep.sources.readers import read_named_table

FOOD_COLUMNS = {"food_name": "food_name", "scientific_name": "scientific_name", "group": "group", "sub_group": "sub_group"}


def underscore_spaces(column: str) -> F.Column:
    """Replace every space by an underscore, one for one; NULL stays NULL."""
    return F.replace(F.col(column), F.lit(" "), F.lit("_"))


def food_subgroup(foods: DataFrame, sub_group: str = "Herbs") -> DataFrame:
    """Foods of one subgroup (exact text) with spaces in the group underscored."""
    projected = select_as(foods, FOOD_COLUMNS).withColumn("group", underscore_spaces("group"))
    return filter_equals(projected, "sub_group", sub_group)


def food_group_counts(foods: DataFrame) -> DataFrame:
    """Rows per (underscored group, subgroup); NULLs are their own groups."""
    return foods.groupBy(underscore_spaces("group").alias("group"), F.col("sub_group")).agg(
        F.count(F.lit(1)).alias("foods")
    )


def subgroup_variants(foods: DataFrame) -> DataFrame:
    """Subgroups written more than one way (case, outer or doubled spaces), with rows per label."""
    return spelling_variants(foods, "sub_group", "sub_group_normalised")


def name_corrections(foods: DataFrame) -> DataFrame:
    """Food names that have a more common name within one typing error, with that name.

    Names are compared without outer spaces and in lower case.  Of equally
    common names the first in binary order is the correction.
    """
    names = foods.select(F.lower(F.trim("food_name")).alias("name")).where("name IS NOT NULL").groupBy("name").agg(F.count(F.lit(1)).alias("rows"))
    close = one_error_apart(names, "name").selectExpr("inline(array(struct(a AS name, b AS other), struct(b AS name, a AS other)))")
    others = names.select(F.col("name").alias("other"), F.col("rows").alias("other_rows"))
    best = close.join(others, "other").groupBy("name").agg(F.min(F.struct((-F.col("other_rows")).alias("less"), "other")).alias("best"))
    found = names.join(best, "name").select("name", "rows", F.col("best.other").alias("correction"), (-F.col("best.less")).alias("correction_rows"))
    better = (F.col("correction_rows") > F.col("rows")) | ((F.col("correction_rows") == F.col("rows")) & (F.col("correction") < F.col("name")))
    return found.where(better)


def run_food_name_corrections(spark: SparkSession, tables: str) -> DataFrame:
    return name_corrections(read_named_table(spark, tables, "food_catalog"))


def run_herb_foods(spark: SparkSession, tables: str) -> DataFrame:
    return food_subgroup(read_named_table(spark, tables, "food_catalog"))


def run_food_subgroup_variants(spark: SparkSession, tables: str) -> DataFrame:
    return subgroup_variants(read_named_table(spark, tables, "food_catalog"))


def run_food_group_counts(spark: SparkSession, tables: str) -> DataFrame:
    return food_group_counts(read_named_table(spark, tables, "food_catalog"))


HERB_FOODS_SQL = """
SELECT food_name, scientific_name, replace("group", ' ', '_') AS "group", sub_group
FROM food_catalog WHERE sub_group = 'Herbs'
"""

FOOD_GROUP_COUNTS_SQL = """
SELECT replace("group", ' ', '_') AS "group", sub_group, CAST(count(*) AS BIGINT) AS foods
FROM food_catalog GROUP BY 1, 2
"""

FOOD_SUBGROUP_VARIANTS_SQL = f"""
SELECT {normalised_sql("sub_group")} AS sub_group_normalised, CAST(count(DISTINCT sub_group) AS BIGINT) AS variants,
       CAST(count(*) AS BIGINT) AS rows
FROM food_catalog WHERE sub_group IS NOT NULL GROUP BY 1 HAVING count(DISTINCT sub_group) > 1
"""

FOOD_NAME_CORRECTIONS_SQL = """
WITH n AS (SELECT lower(trim(food_name, ' ')) AS name, count(*) AS rows FROM food_catalog WHERE food_name IS NOT NULL GROUP BY 1),
s AS (SELECT name, unnest(range(1, length(name) + 1)) AS i FROM n),
less AS (SELECT DISTINCT name, substr(name, 1, i - 1) || substr(name, i + 1) AS part FROM s),
hole AS (SELECT name, substr(name, 1, i - 1) || chr(1) || substr(name, i + 1) AS part FROM s),
close AS (
  SELECT less.name AS a, n.name AS b FROM less JOIN n ON n.name = less.part
  UNION SELECT n.name, less.name FROM less JOIN n ON n.name = less.part
  UNION SELECT x.name, y.name FROM hole x JOIN hole y ON x.part = y.part AND x.name <> y.name
  UNION SELECT name, name FROM n
),
best AS (SELECT a, b, row_number() OVER (PARTITION BY a ORDER BY n.rows DESC, b) AS place, n.rows FROM close JOIN n ON n.name = b)
SELECT n.name, CAST(n.rows AS BIGINT) AS rows, b AS correction, CAST(best.rows AS BIGINT) AS correction_rows
FROM best JOIN n ON n.name = a WHERE place = 1 AND a <> b
"""
