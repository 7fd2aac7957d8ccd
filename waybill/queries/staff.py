"""Transformations and reports for the staff tables."""

from __future__ import annotations

from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.operators import reshape
from waybill.operators.joins import join_lookup
from waybill.operators.latest import keep_latest
from waybill.operators.ordering import sort_with_rank
from waybill.operators.people import parse_age, flatten, is_high_age
from waybill.operators.row_functions import RowFunction, apply_functions
from waybill.operators.sampling import sample_by_key
from waybill.queries.dataset import read_table
from waybill.session import run_concurrently
from waybill.sources.csv_files import (
    read_csv,
    read_csv_partition,
    write_csv,
    write_partitioned_csv,
)
from waybill.sources.folders import new_scratch_path

NAME_COLUMNS = {"Anvel": "anvel", "Mirsa": "mirsa", "Torik": "torik"}


def _read_flattened_staff(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten(read_table(spark, data_dir, "staff"))


def _read_flattened_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    intake_df = flatten(read_table(spark, data_dir, "staff_intake"))
    return {
        "staff": _read_flattened_staff(spark, data_dir),
        "intake": intake_df.withColumn("is_high_age", is_high_age()),
    }


def staff_csv_prepare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the staff and intake tables, write each to a CSV directory, and read them back."""
    tables = _read_flattened_tables(spark, data_dir)
    output_dir = new_scratch_path(spark)
    run_concurrently(
        spark,
        [partial(write_csv, tables[name], f"{output_dir}/{name}") for name in tables],
    )
    csv_tables = {
        name: read_csv(spark, f"{output_dir}/{name}", tables[name].schema)
        for name in tables
    }
    return reshape.union_with_source_label(csv_tables, "batch")


def staff_partitioned_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the flattened staff table as CSV partitioned by gender and return the ``F`` partition."""
    staff_df = _read_flattened_staff(spark, data_dir)
    output_dir = new_scratch_path(spark)
    write_partitioned_csv(staff_df, output_dir, "gender", few=True)
    return read_csv_partition(spark, output_dir, staff_df.schema, "gender", "F")


def staff_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staff who are over 30 or whose club name contains a lowercase ``a``."""
    return _read_flattened_staff(spark, data_dir).filter(
        F.col("club").like("%a%") | is_high_age()
    )


def staff_one_per_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by gender, keeping an arbitrary row for each."""
    return _read_flattened_staff(spark, data_dir).dropDuplicates(["gender"])


def staff_one_per_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-salary row and the row count for each id, breaking ties deterministically."""
    return keep_latest(
        _read_flattened_staff(spark, data_dir), ["id"], ["salary"], count_as="row_cnt"
    )


def staff_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort and rank staff by gender ascending and first name descending."""
    staff_df = _read_flattened_staff(spark, data_dir).select(
        "gender", "first_name", "id"
    )
    return sort_with_rank(staff_df, {"gender": True, "first_name": False}, "sort_rank")


def staff_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union and deduplicate both flattened tables; only the intake table has ``is_high_age``."""
    return reshape.union_by_name(
        _read_flattened_tables(spark, data_dir).values()
    ).distinct()


def staff_gender_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-null country count and the numeric and lexicographic minimum age per gender."""
    return (
        _read_flattened_staff(spark, data_dir)
        # min() on strings needs a sort-based aggregate, so pre-aggregate to the few distinct ages.
        .groupBy("gender", "age")
        .agg(F.count("country").alias("country_cnt"))
        .groupBy("gender")
        .agg(
            F.sum("country_cnt").alias("country_cnt"),
            F.min(parse_age()).alias("min_age"),
            F.min("age").alias("min_age_text"),
        )
    )


def staff_without_dept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staff whose department ID is null or has no match in ``depts``."""
    dept_ids_df = read_table(spark, data_dir, "depts").select(
        F.col("id").alias("dep_id")
    )
    return join_lookup(
        _read_flattened_staff(spark, data_dir), dept_ids_df, ["dep_id"], "left_anti"
    )


def staff_name_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staff by country, pivoting on the three first names in ``NAME_COLUMNS``."""
    return reshape.pivot_counts(
        _read_flattened_staff(spark, data_dir), "country", "first_name", NAME_COLUMNS
    )


def staff_name_pivot_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staff by country, pivoting on every distinct first name."""
    return reshape.pivot_all_counts(
        _read_flattened_staff(spark, data_dir), "country", "first_name"
    )


def staff_name_unpivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the result of ``staff_name_pivot`` to one row per country and first name."""
    pivoted_df = staff_name_pivot(spark, data_dir)
    return reshape.unpivot_counts(
        pivoted_df, "country", "first_name", NAME_COLUMNS, "cnt"
    )


def staff_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a seeded 50% random sample, reproducible as long as the input files are unchanged."""
    return flatten(read_table(spark, data_dir, "staff").sample(fraction=0.5, seed=123))


def staff_keyed_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 50% sample by id, consistent across both tables and across clusters."""
    tables = {
        batch: read_table(spark, data_dir, name).select(
            "id", "first_name", "salary", "dep_id"
        )
        for batch, name in (("staff", "staff"), ("intake", "staff_intake"))
    }
    return sample_by_key(
        reshape.union_with_source_label(tables, "batch"), "id", per_mille=500
    )


def staff_custom_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute salary plus age and id plus salary for each row, returning null on overflow."""

    def add(left: Column, right: Column) -> Column:
        return F.try_add(left.cast("bigint"), right)

    functions = {
        "salary_plus_age": RowFunction(add, ["salary", parse_age()], "bigint"),
        "id_plus_salary": RowFunction(add, ["id", "salary"], "bigint"),
    }
    return apply_functions(_read_flattened_staff(spark, data_dir), functions).select(
        "id", *functions
    )


def staff_python_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute salary plus age, and strip accents from first names for matching with other datasets.

    Spark has no built-in Unicode decomposition, so only the name column is computed in Python.
    """

    def strip_accents(names: pa.Array) -> pa.Array:
        return pc.replace_substring_regex(pc.utf8_normalize(names, "NFD"), r"\pM", "")

    salary = F.col("salary").cast("bigint")
    functions = {
        "salary_plus_age": RowFunction(F.try_add, [salary, parse_age()], "bigint"),
        "plain_name": RowFunction(strip_accents, ["first_name"], "string", "arrays"),
    }
    return apply_functions(_read_flattened_staff(spark, data_dir), functions).select(
        "id", *functions
    )


def group_aggregate_spec(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the raw staff table by department and team using a column-to-function mapping."""
    aggregates = {
        "salary": "sum",
        "id": "count",
        "first_name": "min",
        "second_name": "max",
    }
    return reshape.aggregate(
        read_table(spark, data_dir, "staff"), ["dep_id", "team"], aggregates
    )
