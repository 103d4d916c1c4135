"""Fitted column transforms that persist and compose with MLlib pipelines.

A fit is an aggregate that returns small state (means, modes, category lists, scale factors,
regression coefficients). That state is kept as JSON inside :class:`FittedTransform`, a
``pyspark.ml`` Transformer that saves and loads like any MLlib stage, so a saved
``PipelineModel`` reproduces training-time preparation on scoring batches and on streams.
``transform`` is a chain of projections (no action, no shuffle), which Catalyst collapses into
one whole-stage-codegen span. Large category mappings are not inlined: they are stored as Parquet
tables and joined.
"""

from __future__ import annotations

import json

from pyspark import keyword_only
from pyspark.ml import Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import quote

BROADCAST_ROWS = 1_000_000


class FittedTransform(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Apply a list of fitted column operations, described in JSON."""

    spec = Param(Params._dummy(), "spec", "JSON list of fitted operations",
                 typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, spec: str = "[]"):
        super().__init__()
        self._setDefault(spec="[]")
        self._set(**self._input_kwargs)

    @classmethod
    def of(cls, ops: list[dict]) -> "FittedTransform":
        return cls(spec=json.dumps(ops))

    def ops(self) -> list[dict]:
        return json.loads(self.getOrDefault(self.spec))

    def _transform(self, df: DataFrame) -> DataFrame:
        for op in self.ops():
            df = APPLY[op["op"]](df, op)
        return df


def _replace(df: DataFrame, new: dict[str, Column], drop: tuple[str, ...] = ()) -> DataFrame:
    """Replace or append columns in one projection, keeping order."""
    cols = [new.pop(c).alias(c) if c in new else F.col(quote(c))
            for c in df.columns if c not in drop]
    cols += [v.alias(k) for k, v in new.items()]
    return df.select(*cols)


def _fill(df, op):
    return _replace(df, {c: F.coalesce(F.col(quote(c)), F.lit(v)) for c, v in
                         op["values"].items() if v is not None})


def _ordinal(df, op):
    mapping = F.create_map(*[x for i, v in enumerate(op["values"])
                             for x in (F.lit(v), F.lit(i))]) if op["values"] else None
    x = F.col(quote(op["col"]))
    code = (F.try_element_at(mapping, x) if mapping is not None else F.lit(None)).cast("int")
    out = op.get("out", op["col"])
    drop = (op["col"],) if op.get("drop") and out != op["col"] else ()
    return _replace(df, {out: code}, drop)


def _onehot(df, op):
    x = F.col(quote(op["col"]))
    new = {f"{op['prefix']}{v}": F.coalesce((x == F.lit(v)).cast("int"), F.lit(0))
           for v in op["values"]}
    drop = (op["col"],) if op.get("drop") else ()
    return _replace(df, new, drop)


def _affine(df, op):
    new = {}
    for c, (shift, scale) in op["cols"].items():
        x = F.col(quote(c)).cast("double")
        if scale in (None, 0) or shift is None:
            new[c] = F.when(x.isNotNull(), F.lit(0.0))
        else:
            new[c] = (x - F.lit(shift)) / F.lit(scale)
    return _replace(df, new)


def _expr(df, op):
    return _replace(df, {k: F.expr(v) for k, v in op["cols"].items()})


def _select(df, op):
    """Listed columns in order, then any ``optional`` columns the input happens to carry."""
    extra = [c for c in op.get("optional", []) if c in df.columns and c not in op["cols"]]
    return df.select(*[quote(c) for c in [*op["cols"], *extra]])


def _cast(df, op):
    return _replace(df, {c: F.col(quote(c)).cast(t) for c, t in op["cols"].items()})


def _lookup(df, op):
    """Join a stored (key, value) mapping; unseen or NULL keys get the default."""
    spark = df.sparkSession
    table = spark.read.parquet(op["path"])
    key, out = op["col"], op["out"]
    table = table.select(F.col("key").alias("__lk"), F.col("value").alias("__lv"))
    if op.get("rows", BROADCAST_ROWS + 1) <= BROADCAST_ROWS:
        table = F.broadcast(table)
    joined = df.join(table, F.col(quote(key)) == F.col("__lk"), "left")
    value = F.coalesce(F.col("__lv"), F.lit(op.get("default", 0.0)))
    cols = [value.alias(out) if c == out else F.col(quote(c)) for c in df.columns]
    if out not in df.columns:
        cols.append(value.alias(out))
    return joined.select(*cols)


def _linear_rounds(df, op):
    """Replay chained regression imputation: every round predicts each target's gaps."""
    cols = op["cols"]
    missing = {c: F.col(quote(c)).isNull() | ((F.col(quote(c)) == 0) if op.get("zero_missing")
                                              else F.lit(False)) for c in cols}
    df = _replace(df, {f"__miss_{i}": missing[c] for i, c in enumerate(cols)})
    start = {c: F.when(F.col(f"__miss_{i}"), F.lit(op["start"][c]))
             .otherwise(F.col(quote(c)).cast("double")) for i, c in enumerate(cols)}
    df = _replace(df, start)
    floor = op.get("floor")
    for rnd in op["rounds"]:
        for step in rnd:
            t = step["target"]
            pred = F.lit(step["intercept"])
            for c, w in zip(step["features"], step["coef"]):
                pred = pred + F.lit(w) * F.col(quote(c))
            if floor is not None:
                pred = F.when(pred < F.lit(floor), F.lit(floor)).otherwise(pred)
            i = cols.index(t)
            df = _replace(df, {t: F.when(F.col(f"__miss_{i}"), pred).otherwise(F.col(quote(t)))})
    return df.drop(*[f"__miss_{i}" for i in range(len(cols))])


APPLY = {"fill": _fill, "ordinal": _ordinal, "onehot": _onehot, "affine": _affine,
         "expr": _expr, "select": _select, "cast": _cast, "lookup": _lookup,
         "linear_rounds": _linear_rounds}
