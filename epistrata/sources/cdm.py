"""Input tables of the common data model, with declared column types.

Every loader casts to the schemas below, so downstream operators can rely on the types whatever the
storage produced (Parquet, a catalog table or a JDBC source). Extra columns in the storage are kept
available but the analyses only select what they need; Spark prunes the rest at the scan.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PERSON = T.StructType(
    [
        T.StructField("person_id", T.LongType(), False),
        T.StructField("gender_concept_id", T.LongType()),
        T.StructField("year_of_birth", T.IntegerType()),
        T.StructField("month_of_birth", T.IntegerType()),
        T.StructField("day_of_birth", T.IntegerType()),
        T.StructField("birth_datetime", T.TimestampNTZType()),
        T.StructField("race_concept_id", T.LongType()),
        T.StructField("ethnicity_concept_id", T.LongType()),
        T.StructField("person_source_value", T.StringType()),
        T.StructField("gender_source_value", T.StringType()),
    ]
)

OBSERVATION_PERIOD = T.StructType(
    [
        T.StructField("observation_period_id", T.LongType(), False),
        T.StructField("person_id", T.LongType(), False),
        T.StructField("observation_period_start_date", T.DateType()),
        T.StructField("observation_period_end_date", T.DateType()),
        T.StructField("period_type_concept_id", T.LongType()),
    ]
)

DRUG_ERA = T.StructType(
    [
        T.StructField("drug_era_id", T.LongType(), False),
        T.StructField("person_id", T.LongType(), False),
        T.StructField("drug_concept_id", T.LongType()),
        T.StructField("drug_era_start_date", T.DateType()),
        T.StructField("drug_era_end_date", T.DateType()),
        T.StructField("drug_exposure_count", T.IntegerType()),
        T.StructField("gap_days", T.IntegerType()),
    ]
)

COHORT = T.StructType(
    [
        T.StructField("cohort_definition_id", T.LongType(), False),
        T.StructField("subject_id", T.LongType(), False),
        T.StructField("cohort_start_date", T.DateType()),
        T.StructField("cohort_end_date", T.DateType()),
    ]
)

CONCEPT = T.StructType(
    [
        T.StructField("concept_id", T.LongType(), False),
        T.StructField("concept_name", T.StringType()),
        T.StructField("domain_id", T.StringType()),
        T.StructField("vocabulary_id", T.StringType()),
        T.StructField("concept_class_id", T.StringType()),
        T.StructField("standard_concept", T.StringType()),
        T.StructField("concept_code", T.StringType()),
        T.StructField("valid_start_date", T.DateType()),
        T.StructField("valid_end_date", T.DateType()),
        T.StructField("invalid_reason", T.StringType()),
    ]
)

CDM_SOURCE = T.StructType(
    [
        T.StructField("cdm_source_name", T.StringType()),
        T.StructField("cdm_source_abbreviation", T.StringType()),
        T.StructField("cdm_holder", T.StringType()),
        T.StructField("source_description", T.StringType()),
        T.StructField("source_documentation_reference", T.StringType()),
        T.StructField("cdm_release_date", T.DateType()),
        T.StructField("cdm_version", T.StringType()),
        T.StructField("vocabulary_version", T.StringType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "person": PERSON,
    "observation_period": OBSERVATION_PERIOD,
    "drug_era": DRUG_ERA,
    "cohort": COHORT,
    "concept": CONCEPT,
    "cdm_source": CDM_SOURCE,
}

# The columns each table must carry; the others are optional and read as NULL when absent.
REQUIRED: dict[str, tuple[str, ...]] = {
    "person": ("person_id", "gender_concept_id", "year_of_birth"),
    "observation_period": (
        "person_id",
        "observation_period_start_date",
        "observation_period_end_date",
    ),
    "drug_era": ("person_id", "drug_concept_id", "drug_era_start_date", "drug_era_end_date"),
    "cohort": ("cohort_definition_id", "subject_id", "cohort_start_date", "cohort_end_date"),
    "concept": ("concept_id", "concept_name"),
    "cdm_source": ("cdm_source_name",),
}


def conform(df: DataFrame, table: str) -> DataFrame:
    """Cast ``df`` to the declared schema of ``table``, in declared column order.

    Names match in any case. Required columns must exist; optional ones missing from the storage
    become typed NULLs.
    """
    schema = SCHEMAS[table]
    present = {c.lower(): c for c in df.columns}
    missing = [c for c in REQUIRED[table] if c not in present]
    if missing:
        raise ValueError(f"table {table} lacks required columns {missing}")
    cols = []
    for field in schema.fields:
        if field.name in present:
            cols.append(df[present[field.name]].cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


class Cdm:
    """The tables one analysis reads, as lazy DataFrames with declared types.

    Each table is given as a DataFrame, or as a function of no arguments that reads it. A function
    is called the first time the table is used, and only then, so an analysis opens (and has Spark
    read the file metadata of) only the tables it needs.
    """

    def __init__(
        self,
        person: DataFrame | Callable[[], DataFrame],
        observation_period: DataFrame | Callable[[], DataFrame],
        drug_era: DataFrame | Callable[[], DataFrame],
        cohort: DataFrame | Callable[[], DataFrame],
        concept: DataFrame | Callable[[], DataFrame],
        cdm_source: DataFrame | Callable[[], DataFrame],
    ):
        self._sources = {
            "person": person,
            "observation_period": observation_period,
            "drug_era": drug_era,
            "cohort": cohort,
            "concept": concept,
            "cdm_source": cdm_source,
        }
        self._opened: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        """The table called ``name``, opened on first use."""
        if name not in self._opened:
            source = self._sources[name]
            self._opened[name] = source if isinstance(source, DataFrame) else source()
        return self._opened[name]

    @property
    def person(self) -> DataFrame:
        return self.table("person")

    @property
    def observation_period(self) -> DataFrame:
        return self.table("observation_period")

    @property
    def drug_era(self) -> DataFrame:
        return self.table("drug_era")

    @property
    def cohort(self) -> DataFrame:
        return self.table("cohort")

    @property
    def concept(self) -> DataFrame:
        return self.table("concept")

    @property
    def cdm_source(self) -> DataFrame:
        return self.table("cdm_source")

    def with_cohort(self, cohort: DataFrame) -> "Cdm":
        """The same tables with another cohort-shaped table in place of ``cohort``."""
        sources = {**self._sources, **self._opened, "cohort": conform(cohort, "cohort")}
        return Cdm(**sources)


def load_parquet(spark: SparkSession, path: str, cohort_table: str = "cohort") -> Cdm:
    """Read the tables from ``{path}/{name}.parquet`` (a file or a folder of files each).

    ``cohort_table`` names the cohort-shaped table, which need not be called ``cohort``.
    """
    base = path.rstrip("/")

    def read(name: str, table: str) -> Callable[[], DataFrame]:
        return lambda: conform(spark.read.parquet(f"{base}/{name}.parquet"), table)

    return Cdm(
        person=read("person", "person"),
        observation_period=read("observation_period", "observation_period"),
        drug_era=read("drug_era", "drug_era"),
        cohort=read(cohort_table, "cohort"),
        concept=read("concept", "concept"),
        cdm_source=read("cdm_source", "cdm_source"),
    )


def load_catalog(
    spark: SparkSession,
    cdm_database: str,
    results_database: str | None = None,
    cohort_table: str = "cohort",
) -> Cdm:
    """Read the tables from the session catalog.

    The clinical tables live in ``cdm_database``; the cohort table lives in ``results_database``
    (the same database when not given) under the name ``cohort_table``.
    """
    results = results_database or cdm_database

    def read(qualified: str, table: str) -> Callable[[], DataFrame]:
        return lambda: conform(spark.table(qualified), table)

    return Cdm(
        person=read(f"{cdm_database}.person", "person"),
        observation_period=read(f"{cdm_database}.observation_period", "observation_period"),
        drug_era=read(f"{cdm_database}.drug_era", "drug_era"),
        cohort=read(f"{results}.{cohort_table}", "cohort"),
        concept=read(f"{cdm_database}.concept", "concept"),
        cdm_source=read(f"{cdm_database}.cdm_source", "cdm_source"),
    )
