"""Spark ML pipeline stages for the listing feature recipe.

Stateless steps are ``Transformer``s; steps that learn from a fit table are
``Estimator``/``Model`` pairs whose fitted state stays a distributed DataFrame,
written once at fit time to the session's shared checkpoint folder.
Every stage can be saved and loaded with ``pyspark.ml`` persistence, so a
fitted ``PipelineModel`` scores new data in a later session without the
training rows.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import (
    DefaultParamsReadable, DefaultParamsReader, DefaultParamsWritable, DefaultParamsWriter,
    MLReadable, MLReader, MLWritable, MLWriter,
)
from pyspark.sql import Column, DataFrame, functions as F

from abode.functions import (
    AMENITY_PATTERNS, keyword_flag, parse_timestamp, safe_divide, template_column,
)
from abode.operators.groups import GroupStatsState, apply_group_stats, fit_group_stats
from abode.operators.spatial import fit_points, neighbor_means_from_points, neighbor_stat_name
from abode.operators.temporal import asof_lookup, rolling_rows_stat
from abode.session import materialize


def declare_param(name: str, doc: str, conv=TypeConverters.identity) -> Param:
    return Param(Params._dummy(), name, doc, typeConverter=conv)


class ConfiguredParams(Params):
    """Sets keyword arguments as params."""

    def _configure(self, **kwargs):
        self._set(**{k: v for k, v in kwargs.items() if v is not None})
        return self

    def _get(self, name: str):
        return self.getOrDefault(self.getParam(name))


class _StateWriter(MLWriter):
    """Saves params as JSON metadata and each state DataFrame as Parquet."""

    def __init__(self, instance):
        super().__init__()
        self.instance = instance

    def saveImpl(self, path: str) -> None:
        frames = self.instance._state_frames()
        extra = {"frames": sorted(frames), "state": self.instance._state_values()}
        DefaultParamsWriter.saveMetadata(self.instance, path, self.sparkSession, extraMetadata=extra)
        for name, df in frames.items():
            df.write.parquet(f"{path}/{name}")


class _StateReader(MLReader):
    def __init__(self, cls):
        super().__init__()
        self.cls = cls

    def load(self, path: str):
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        inst = self.cls()
        inst._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(inst, metadata)
        frames = {n: self.sparkSession.read.parquet(f"{path}/{n}") for n in metadata["frames"]}
        inst._restore_state(frames, metadata["state"])
        return inst


class _StatefulModel(Model, MLReadable, MLWritable):
    def write(self) -> MLWriter:
        return _StateWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _StateReader(cls)


# ---------------------------------------------------------------- stateless


class KeywordFlags(Transformer, ConfiguredParams, DefaultParamsReadable, DefaultParamsWritable):
    """One boolean column per ``[name, regex]``: true when some lower-cased
    element of ``inputCol`` contains a match. Columns are named by ``name``."""

    inputCol = declare_param("inputCol", "array<string> column to search", TypeConverters.toString)
    patterns = declare_param("patterns", "list of [output column, regex]")

    def __init__(self, inputCol: str = "features", patterns=None):
        super().__init__()
        default = [[f"feature_{n}", p] for n, p in AMENITY_PATTERNS]
        self._setDefault(inputCol="features", patterns=default)
        self._configure(inputCol=inputCol, patterns=patterns)

    def _transform(self, df: DataFrame) -> DataFrame:
        col = self._get("inputCol")
        return df.withColumns({name: keyword_flag(col, pat) for name, pat in self._get("patterns")})


class CopyColumns(Transformer, ConfiguredParams, DefaultParamsReadable, DefaultParamsWritable):
    """Copy columns under a prefix (``{prefix}{col}``), keeping the originals."""

    inputCols = declare_param("inputCols", "columns to copy", TypeConverters.toListString)
    prefix = declare_param("prefix", "name prefix of the copies", TypeConverters.toString)

    def __init__(self, inputCols=None, prefix: str = "feature_"):
        super().__init__()
        self._setDefault(inputCols=[], prefix="feature_")
        self._configure(inputCols=inputCols, prefix=prefix)

    def _transform(self, df: DataFrame) -> DataFrame:
        pre = self._get("prefix")
        return df.withColumns({f"{pre}{c}": F.col(c) for c in self._get("inputCols")})


class ExpressionFeature(Transformer, ConfiguredParams, DefaultParamsReadable, DefaultParamsWritable):
    """Evaluate a template such as ``{0}-{1}`` over ``inputCols`` into
    ``{prefix}{identifier}``. The number of distinct slots must equal the
    number of columns."""

    inputCols = declare_param("inputCols", "columns bound to {0}, {1}, ...", TypeConverters.toListString)
    template = declare_param("template", "Spark SQL arithmetic with {i} slots", TypeConverters.toString)
    identifier = declare_param("identifier", "output name after the prefix", TypeConverters.toString)
    prefix = declare_param("prefix", "output name prefix", TypeConverters.toString)

    def __init__(self, inputCols=None, template=None, identifier=None, prefix: str = "feature_"):
        super().__init__()
        self._setDefault(prefix="feature_")
        self._configure(inputCols=inputCols, template=template, identifier=identifier, prefix=prefix)
        if inputCols is not None and template is not None:
            template_column(template, inputCols)

    def _transform(self, df: DataFrame) -> DataFrame:
        expr = template_column(self._get("template"), self._get("inputCols"))
        return df.withColumn(self._get("prefix") + self._get("identifier"), expr.cast("double"))


class RatioFeature(Transformer, ConfiguredParams, DefaultParamsReadable, DefaultParamsWritable):
    """``numerator / denominator`` as DOUBLE, keeping ±Infinity for x/0 and
    giving NULL for 0/0, into ``{prefix}{identifier}``."""

    numeratorCol = declare_param("numeratorCol", "numerator column", TypeConverters.toString)
    denominatorCol = declare_param("denominatorCol", "denominator column", TypeConverters.toString)
    identifier = declare_param("identifier", "output name after the prefix", TypeConverters.toString)
    prefix = declare_param("prefix", "output name prefix", TypeConverters.toString)

    def __init__(self, numeratorCol=None, denominatorCol=None, identifier=None, prefix: str = "feature_"):
        super().__init__()
        self._setDefault(prefix="feature_")
        self._configure(numeratorCol=numeratorCol, denominatorCol=denominatorCol,
                        identifier=identifier, prefix=prefix)

    def _transform(self, df: DataFrame) -> DataFrame:
        out = self._get("prefix") + self._get("identifier")
        return df.withColumn(out, safe_divide(self._get("numeratorCol"), self._get("denominatorCol")))


def _length(c: str, dtype: str):
    return F.when(F.col(c).isNotNull(), F.size(c) if dtype.startswith("array") else F.length(c))


# One-argument column functions a mapped feature can apply, by the name that
# ends its output column.
MAPPERS = {
    "len": _length,
    "lower": lambda c, t: F.lower(c),
    "upper": lambda c, t: F.upper(c),
    "abs": lambda c, t: F.abs(c),
    "sqrt": lambda c, t: F.sqrt(c),
    "log1p": lambda c, t: F.log1p(c),
}


def register_mapper(name: str, function: Callable[[Column], Column]) -> None:
    """Let mapped features apply ``function`` under ``name``. A saved stage
    stores the name only, so register it again before loading the stage."""
    MAPPERS[name] = lambda c, t: function(F.col(c))


class MappedFeature(Transformer, ConfiguredParams, DefaultParamsReadable, DefaultParamsWritable):
    """Apply a named one-argument function to each input column, into
    ``{prefix}{col}_{function}``; ``len`` counts array elements or characters."""

    inputCols = declare_param("inputCols", "columns to map", TypeConverters.toListString)
    function = declare_param("function", "name of a built-in or registered function", TypeConverters.toString)
    prefix = declare_param("prefix", "output name prefix", TypeConverters.toString)

    def __init__(self, inputCols=None, function: str = "len", prefix: str = "feature_"):
        super().__init__()
        if function not in MAPPERS:
            raise ValueError(f"unknown function {function!r}; expected one of {sorted(MAPPERS)}")
        self._setDefault(inputCols=[], function="len", prefix="feature_")
        self._configure(inputCols=inputCols, function=function, prefix=prefix)

    def _transform(self, df: DataFrame) -> DataFrame:
        fn, pre, types = self._get("function"), self._get("prefix"), dict(df.dtypes)
        return df.withColumns({f"{pre}{c}_{fn}": MAPPERS[fn](c, types[c]) for c in self._get("inputCols")})


_DATE_PARTS = {
    "year": F.year, "month": F.month, "day": F.dayofmonth, "hour": F.hour,
    "minute": F.minute, "second": F.second, "weekday": F.weekday,
    "microsecond": lambda c: (F.date_part(F.lit("SECOND"), c) * 1000000).cast("long") % 1000000,
}


class DateParts(Transformer, ConfiguredParams, DefaultParamsReadable, DefaultParamsWritable):
    """Parse ``inputCol`` as a posting time and add ``{prefix}time_{part}`` per
    part (year, month, day, hour, minute, second, microsecond, weekday).
    Unparsable text gives NULL parts; an input that is already a timestamp is
    used as is."""

    inputCol = declare_param("inputCol", "text or timestamp column", TypeConverters.toString)
    parts = declare_param("parts", "attributes to extract", TypeConverters.toListString)
    prefix = declare_param("prefix", "output name prefix", TypeConverters.toString)

    def __init__(self, inputCol: str = "created", parts=None, prefix: str = "feature_"):
        super().__init__()
        self._setDefault(inputCol="created", parts=["month"], prefix="feature_")
        self._configure(inputCol=inputCol, parts=parts, prefix=prefix)

    def _transform(self, df: DataFrame) -> DataFrame:
        col = self._get("inputCol")
        src = dict(df.dtypes)[col]
        ts = F.col(col).cast("timestamp_ntz") if src.startswith("timestamp") else parse_timestamp(col)
        pre = self._get("prefix")
        return df.withColumns({f"{pre}time_{p}": _DATE_PARTS[p](ts).cast("int") for p in self._get("parts")})


class KeepFeatures(Transformer, ConfiguredParams, DefaultParamsReadable, DefaultParamsWritable):
    """Keep the pass-through columns that are present, then every column whose
    name starts with exactly ``prefix`` (case-sensitive), in table order. A
    fitted pipeline can so carry labels through on labelled rows and still
    score unlabelled ones."""

    prefix = declare_param("prefix", "name prefix of kept columns", TypeConverters.toString)
    passthrough = declare_param("passthrough", "columns always kept, first", TypeConverters.toListString)

    def __init__(self, prefix: str = "feature_", passthrough=None):
        super().__init__()
        self._setDefault(prefix="feature_", passthrough=[])
        self._configure(prefix=prefix, passthrough=passthrough)

    def _transform(self, df: DataFrame) -> DataFrame:
        keep = [c for c in self._get("passthrough") if c in df.columns]
        pat = re.compile("^" + re.escape(self._get("prefix")))
        keep += [c for c in df.columns if pat.match(c) and c not in keep]
        return df.select(*[F.col(f"`{c}`") for c in keep])


# ---------------------------------------------------------------- stateful


class NeighborStats(Estimator, ConfiguredParams, DefaultParamsReadable, DefaultParamsWritable):
    """Learn fit points; the model adds a statistic of each value column over fit
    rows within ``radius`` of every row (``0 < d < radius``, or ``d < radius``
    with ``includeColocated``). Output ``feature_{col}_{function}_nbr_{metric}``."""

    xCol = declare_param("xCol", "first coordinate", TypeConverters.toString)
    yCol = declare_param("yCol", "second coordinate", TypeConverters.toString)
    valueCols = declare_param("valueCols", "columns to average", TypeConverters.toListString)
    radius = declare_param("radius", "strict distance bound", TypeConverters.toFloat)
    metric = declare_param("metric", "chebyshev, euclidean or cityblock", TypeConverters.toString)
    includeColocated = declare_param("includeColocated", "count rows at distance 0", TypeConverters.toBoolean)
    function = declare_param("function", "statistic: mean, sum, count, min, max, var or std", TypeConverters.toString)

    def __init__(self, xCol="latitude", yCol="longitude", valueCols=None, radius=0.001,
                 metric="chebyshev", includeColocated=False, function="mean"):
        super().__init__()
        self._setDefault(xCol="latitude", yCol="longitude", valueCols=[], radius=0.001,
                         metric="chebyshev", includeColocated=False, function="mean")
        self._configure(xCol=xCol, yCol=yCol, valueCols=valueCols, radius=radius, metric=metric,
                        includeColocated=includeColocated, function=function)

    def _fit(self, df: DataFrame) -> "NeighborStatsModel":
        pts = fit_points(df, self._get("xCol"), self._get("yCol"), self._get("valueCols"),
                         self._get("function"))
        model = NeighborStatsModel()
        self._copyValues(model)
        model.points = materialize(pts, "neighbor-points")
        return model


class NeighborStatsModel(_StatefulModel, ConfiguredParams):
    xCol = NeighborStats.xCol
    yCol = NeighborStats.yCol
    valueCols = NeighborStats.valueCols
    radius = NeighborStats.radius
    metric = NeighborStats.metric
    includeColocated = NeighborStats.includeColocated
    function = NeighborStats.function

    def __init__(self):
        super().__init__()
        self._setDefault(xCol="latitude", yCol="longitude", valueCols=[], radius=0.001,
                         metric="chebyshev", includeColocated=False, function="mean")
        self.points = None

    def _state_frames(self):
        return {"points": self.points}

    def _state_values(self):
        return {}

    def _restore_state(self, frames, values):
        self.points = frames["points"]

    def _transform(self, df: DataFrame) -> DataFrame:
        metric = self._get("metric")
        vals = self._get("valueCols")
        names = {v: neighbor_stat_name(v, metric, self._get("function")) for v in vals}
        return neighbor_means_from_points(
            df, self.points, self._get("xCol"), self._get("yCol"), vals, self._get("radius"),
            metric, self._get("includeColocated"), names, fn=self._get("function"),
        )


class GroupStats(Estimator, ConfiguredParams, DefaultParamsReadable, DefaultParamsWritable):
    """Learn per-group statistics with a support threshold; rare and unseen keys get
    the statistic over the pooled rare rows (or NULL with ``fallback=False``).
    Output ``{prefix}{col}_groupby_{key}_{function}_min_{minCount}``."""

    keyCol = declare_param("keyCol", "group key", TypeConverters.toString)
    valueCols = declare_param("valueCols", "columns to average; the first sets support", TypeConverters.toListString)
    minCount = declare_param("minCount", "support needed to be a common group", TypeConverters.toInt)
    fallback = declare_param("fallback", "pool rare rows for rare and unseen keys", TypeConverters.toBoolean)
    function = declare_param("function", "statistic: mean, sum, count, min, max, var or std", TypeConverters.toString)
    prefix = declare_param("prefix", "output name prefix", TypeConverters.toString)

    def __init__(self, keyCol=None, valueCols=None, minCount=10, fallback=True, prefix="feature_", function="mean"):
        super().__init__()
        self._setDefault(minCount=10, fallback=True, prefix="feature_", valueCols=[], function="mean")
        self._configure(keyCol=keyCol, valueCols=valueCols, minCount=minCount, fallback=fallback,
                        prefix=prefix, function=function)

    def _fit(self, df: DataFrame) -> "GroupStatsModel":
        state = fit_group_stats(df, self._get("keyCol"), self._get("valueCols"),
                                self._get("minCount"), self._get("fallback"), store=materialize,
                                fn=self._get("function"))
        model = GroupStatsModel()
        self._copyValues(model)
        model.state = state
        return model


class GroupStatsModel(_StatefulModel, ConfiguredParams):
    keyCol = GroupStats.keyCol
    valueCols = GroupStats.valueCols
    minCount = GroupStats.minCount
    fallback = GroupStats.fallback
    function = GroupStats.function
    prefix = GroupStats.prefix

    def __init__(self):
        super().__init__()
        self._setDefault(minCount=10, fallback=True, prefix="feature_", valueCols=[], function="mean")
        self.state = None

    def _state_frames(self):
        return {"common": self.state.common}

    def _state_values(self):
        return {"fallback": self.state.fallback}

    def _restore_state(self, frames, values):
        self.state = GroupStatsState(self._get("keyCol"), self._get("valueCols"), self._get("minCount"),
                                     frames["common"], values["fallback"], self._get("function"))

    def _transform(self, df: DataFrame) -> DataFrame:
        return apply_group_stats(df, self.state, self._get("prefix"))


class RollingHistory(Estimator, ConfiguredParams, DefaultParamsReadable, DefaultParamsWritable):
    """Learn a statistic of ``valueCol`` over each fit row and the ``rows - 1``
    before it in time order; the model gives each row the latest such value as
    of its own time (fit rows at the same second count). Frames with fewer than
    ``minPeriods`` values have none; ``fill``, if set, stands in for NULLs. The name keeps the
    ``_days`` suffix although the frame counts rows."""

    timeCol = declare_param("timeCol", "posting time (text or timestamp)", TypeConverters.toString)
    idCol = declare_param("idCol", "unique id breaking time ties", TypeConverters.toString)
    valueCol = declare_param("valueCol", "column to roll", TypeConverters.toString)
    rows = declare_param("rows", "frame length in rows", TypeConverters.toInt)
    function = declare_param("function", "mean, sum, count, min, max, median, var or std", TypeConverters.toString)
    minPeriods = declare_param("minPeriods", "values a frame needs", TypeConverters.toInt)
    fill = declare_param("fill", "value that replaces NULLs before rolling", TypeConverters.toFloat)
    prefix = declare_param("prefix", "output name prefix", TypeConverters.toString)

    def __init__(self, timeCol="created", idCol="listing_id", valueCol="price", rows=7, prefix="feature_",
                 function="mean", minPeriods=1, fill=None):
        super().__init__()
        self._setDefault(timeCol="created", idCol="listing_id", valueCol="price", rows=7, prefix="feature_",
                         function="mean", minPeriods=1)
        self._configure(timeCol=timeCol, idCol=idCol, valueCol=valueCol, rows=rows, prefix=prefix,
                        function=function, minPeriods=minPeriods, fill=fill)

    def _fit(self, df: DataFrame) -> "RollingHistoryModel":
        t, i, v = self._get("timeCol"), self._get("idCol"), self._get("valueCol")
        timed = df.select(i, v, _as_time(df, t).alias("_t")).where(F.col("_t").isNotNull())
        if self.isDefined(self.fill):
            timed = timed.withColumn(v, F.coalesce(F.col(v), F.lit(self._get("fill"))))
        rolled = rolling_rows_stat(timed, "_t", i, v, self._get("rows"), "_roll", self._get("function"),
                                   self._get("minPeriods"))
        model = RollingHistoryModel()
        self._copyValues(model)
        model.rolls = materialize(rolled.select(i, "_t", "_roll").where(F.col("_roll").isNotNull()), "rolls")
        return model


def _as_time(df: DataFrame, col: str):
    src = dict(df.dtypes)[col]
    return F.col(col).cast("timestamp_ntz") if src.startswith("timestamp") else parse_timestamp(col)


class RollingHistoryModel(_StatefulModel, ConfiguredParams):
    timeCol = RollingHistory.timeCol
    idCol = RollingHistory.idCol
    valueCol = RollingHistory.valueCol
    rows = RollingHistory.rows
    prefix = RollingHistory.prefix

    def __init__(self):
        super().__init__()
        self._setDefault(timeCol="created", idCol="listing_id", valueCol="price", rows=7, prefix="feature_")
        self.rolls = None

    def output_name(self) -> str:
        return f"{self._get('prefix')}{self._get('valueCol')}_rollup_{self._get('rows')}_days"

    def _state_frames(self):
        return {"rolls": self.rolls}

    def _state_values(self):
        return {}

    def _restore_state(self, frames, values):
        self.rolls = frames["rolls"]

    def _transform(self, df: DataFrame) -> DataFrame:
        t, i = self._get("timeCol"), self._get("idCol")
        probe = df.select(i, _as_time(df, t).alias("_t"))
        found = asof_lookup(probe, self.rolls, "_t", i, ["_roll"], {"_roll": self.output_name()})
        return df.join(found.drop("_t"), i, "left")
