"""Declared schemas of the input tables and checked Parquet reads.

Every job reads its inputs through :func:`read_table`. The declared schema is compared with the
file footer before any data is read, so a column whose stored type differs from the declaration
fails the job instead of turning silently into NULLs. Floating NaN is converted to NULL on entry,
so aggregates and comparisons treat it as a gap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

L, I, D, S = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType()
TS = T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


LOAN_COLUMNS = (
    ("person_age", L), ("person_income", L), ("person_home_ownership", S),
    ("person_emp_length", D), ("loan_intent", S), ("loan_grade", S), ("loan_amnt", L),
    ("loan_int_rate", D), ("loan_percent_income", D), ("cb_person_default_on_file", S),
    ("cb_person_cred_hist_length", L), ("loan_status", I),
)

SCHEMAS: dict[str, T.StructType] = {
    "transactions": _schema(
        ("txn_id", L), ("step", I), ("type", S), ("amount", D), ("nameOrig", S),
        ("oldbalanceOrg", D), ("newbalanceOrig", D), ("nameDest", S), ("oldbalanceDest", D),
        ("newbalanceDest", D), ("isFraud", I), ("isFlaggedFraud", I), ("ingested_at", TS),
    ),
    "loan_applications": _schema(("id", L), *LOAN_COLUMNS),
    "credit_history": _schema(*LOAN_COLUMNS),
    "policies": _schema(
        ("id", L), ("age", D), ("gender", S), ("annual_income", D), ("marital_status", S),
        ("number_of_dependents", D), ("education_level", S), ("occupation", S),
        ("health_score", D), ("location", S), ("policy_type", S), ("previous_claims", D),
        ("vehicle_age", D), ("credit_score", D), ("insurance_duration", D),
        ("policy_start_date", S), ("customer_feedback", S), ("smoking_status", S),
        ("exercise_frequency", S), ("property_type", S), ("premium_amount", D),
    ),
    "car_listings": _schema(
        ("id", L), ("brand", S), ("model", S), ("model_year", L), ("milage", L),
        ("fuel_type", S), ("engine", S), ("transmission", S), ("ext_col", S), ("int_col", S),
        ("accident", S), ("clean_title", S), ("price", L),
    ),
    "survey_responses": _schema(
        ("id", L), ("gender", I), ("age", D), ("is_student", I), ("academic_pressure", D),
        ("work_pressure", D), ("cgpa", D), ("study_satisfaction", D), ("job_satisfaction", D),
        ("sleep_hours", D), ("dietary_habits", D), ("suicidal_thoughts", I),
        ("work_study_hours", D), ("financial_stress", D), ("family_history", I),
        ("depression", I),
    ),
    "reviews": _schema(("review_id", L), ("text", S), ("label", I)),
    "trials": _schema(
        ("trial_id", L), ("study_name", S), ("number", I), ("state", S), ("value", D),
        ("values", T.ArrayType(D)), ("objectives", T.ArrayType(S)),
        ("directions", T.ArrayType(S)), ("params_max_depth", I), ("params_learning_rate", D),
        ("params_n_estimators", I), ("params_subsample", D), ("params_colsample_bytree", D),
        ("params_booster", S), ("params_n_layers", I), ("params_units", I),
        ("params_dropout", D), ("datetime_start", TS), ("datetime_complete", TS),
    ),
    "entity_gazetteer": _schema(("phrase_id", I), ("phrase", S), ("label", S)),
}


class SchemaMismatch(ValueError):
    """Raised when a stored table does not match its declared schema."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def check_schema(found: T.StructType, declared: T.StructType, name: str) -> None:
    """Fail unless ``found`` has exactly the declared column names and types, in order."""
    got = [(f.name, f.dataType.simpleString()) for f in found.fields]
    want = [(f.name, f.dataType.simpleString()) for f in declared.fields]
    if got != want:
        missing = [c for c in want if c not in got]
        extra = [c for c in got if c not in want]
        raise SchemaMismatch(f"{name}: stored columns differ from the declaration; "
                             f"expected but absent {missing}, present but undeclared {extra}")


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace floating NaN by NULL in every float and double column (one projection)."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            cols.append(F.when(F.isnan(f.name), F.lit(None).cast(f.dataType))
                        .otherwise(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def read_table(spark: SparkSession, root: str, name: str, check: bool = True) -> DataFrame:
    """Read table ``name`` under ``root`` with its declared schema.

    The footer schema is checked against the declaration (no data is scanned for that); NaN
    becomes NULL. Tables without a declaration are read as stored.
    """
    path = table_path(root, name)
    declared = SCHEMAS.get(name)
    if declared is None:
        return spark.read.parquet(path)
    if check:
        check_schema(spark.read.parquet(path).schema, declared, name)
    return nan_to_null(spark.read.schema(declared).parquet(path))
