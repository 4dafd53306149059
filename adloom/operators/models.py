"""Two-target regression with a small neural network, validation by holdout
and by contiguous folds, and arg-max classification of score vectors.

Training is data-parallel and the same at every size. The network has few
weights, so each step of the Levenberg-Marquardt method needs only small sums
over the rows: the loss, its gradient and the approximate Hessian. One Spark
job computes them in Arrow batches and adds them up; the weights for the next
step are solved from the sums. How rows are spread over partitions does not
matter, and no task or process holds more than a batch. Several models (the
holdout model and one per fold) train in the same jobs, each on its own mask
of the rows. Prediction is a native Column expression (``tanh`` layers), so
scoring runs inside whole-stage codegen.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from adloom.functions.numbering import with_global_position
from adloom.session import ship_with_tasks

ship_with_tasks(__name__)

FEATURES = ("v1", "v2", "v3", "v4", "v5")
TARGETS = ("v6", "v7")


@dataclass(frozen=True)
class MlpConfig:
    """Network shape and training schedule: training ends once ``patience``
    steps in a row improve the loss by less than the part ``tolerance``."""
    hidden: tuple[int, ...] = (5, 5)
    max_iterations: int = 60
    tolerance: float = 1e-2
    patience: int = 3
    seed: int | None = 7


# ---------------------------------------------------------------- splits

def holdout_split(df: DataFrame, key: str = "sample_id", seed: int = 42, one_in: int = 5,
                  flag: str = "holdout") -> DataFrame:
    """Flag one of every ``one_in`` consecutive integer keys as holdout,
    chosen by a hash of the seed and the run of keys. The flag is a function
    of key and seed alone, whatever other rows there are, and the share stays
    close to ``1 / one_in`` even in a small table."""
    run = F.floor(F.col(key) / F.lit(one_in))
    chosen = F.pmod(F.xxhash64(F.lit(seed), run), F.lit(one_in))
    return df.withColumn(flag, F.pmod(F.col(key), F.lit(one_in)) == chosen)


def contiguous_folds(df: DataFrame, key: str = "sample_id", k: int = 10, name: str = "fold") -> DataFrame:
    """Assign ``k`` contiguous, unshuffled folds in ``key`` order (sizes differ by at most 1)."""
    numbered = with_global_position(df, [key], "_pos", total="_n")
    return (numbered.withColumn(name, F.floor(F.col("_pos") * F.lit(k) / F.col("_n")).cast("int"))
            .drop("_pos", "_n"))


# ---------------------------------------------------------------- network

def _shapes(n_in: int, hidden: Sequence[int], n_out: int):
    sizes = [n_in, *hidden, n_out]
    return [(sizes[i], sizes[i + 1]) for i in range(len(sizes) - 1)]


def _init(shapes, rng: np.random.Generator) -> np.ndarray:
    parts = []
    for a, b in shapes:
        limit = np.sqrt(6.0 / (a + b))
        parts.append(rng.uniform(-limit, limit, size=(a, b)).ravel())
        parts.append(np.zeros(b))
    return np.concatenate(parts)


def _unpack(w: np.ndarray, shapes):
    out, i = [], 0
    for a, b in shapes:
        out.append((w[i:i + a * b].reshape(a, b), w[i + a * b:i + a * b + b]))
        i += a * b + b
    return out


def _forward(x: np.ndarray, layers):
    acts = [x]
    h = x
    for j, (W, b) in enumerate(layers):
        z = h @ W + b
        h = z if j == len(layers) - 1 else np.tanh(z)
        acts.append(h)
    return acts


def step_sums(w: np.ndarray, x: np.ndarray, y: np.ndarray, shapes) -> np.ndarray:
    """Sums over the rows that a training step needs, as one vector: row
    count, half the squared error, its gradient and the Gauss-Newton matrix."""
    layers = _unpack(w, shapes)
    acts = _forward(x, layers)
    error = acts[-1] - y
    gradient = np.zeros(len(w))
    matrix = np.zeros((len(w), len(w)))
    for output in range(y.shape[1]):
        delta = np.zeros_like(y)
        delta[:, output] = 1.0
        parts = []
        for j in range(len(layers) - 1, -1, -1):
            parts += [delta, np.einsum("ni,no->nio", acts[j], delta).reshape(len(x), -1)]
            if j:
                delta = (delta @ layers[j][0].T) * (1.0 - acts[j] ** 2)
        jacobian = np.hstack(parts[::-1])
        gradient += jacobian.T @ error[:, output]
        matrix += jacobian.T @ jacobian
    return np.concatenate([[len(x), 0.5 * np.sum(error * error)], gradient, matrix.ravel()])


class _Search:
    """One model's place in the search for the smallest loss."""

    def __init__(self, weights: np.ndarray, config: MlpConfig):
        self.weights = self.trial = weights
        self.config = config
        self.loss, self.damping, self.small_steps = np.inf, 1e-2, 0
        self.gradient = self.matrix = None

    @property
    def done(self) -> bool:
        return self.small_steps >= self.config.patience

    def take(self, sums: np.ndarray) -> None:
        """Accept or reject the trial by its sums and set the next trial."""
        k = len(self.weights)
        loss = sums[1] / sums[0]
        gain = self.loss - loss
        if gain > 0:
            small = gain <= self.config.tolerance * loss
            self.weights, self.loss = self.trial, loss
            self.gradient, self.matrix = sums[2:2 + k] / sums[0], sums[2 + k:].reshape(k, k) / sums[0]
            self.damping = max(self.damping / 5, 1e-9)
        else:
            small = self.damping > 1e6
            self.damping *= 5
        self.small_steps = self.small_steps + 1 if small else self.small_steps if gain <= 0 else 0
        ridge = np.diag(self.damping * (np.diag(self.matrix) + 1e-6))
        self.trial = self.weights - np.linalg.solve(self.matrix + ridge, self.gradient)


@dataclass
class MlpModel:
    """Fitted weights with the standardisation of inputs and targets."""
    features: tuple[str, ...]
    targets: tuple[str, ...]
    hidden: tuple[int, ...]
    weights: list[float]
    x_mean: list[float]
    x_std: list[float]
    y_mean: list[float]
    y_std: list[float]
    iterations: int
    loss: float

    def to_json(self) -> str:
        return json.dumps(self.__dict__)

    @staticmethod
    def from_json(text: str) -> MlpModel:
        d = json.loads(text)
        d["features"] = tuple(d["features"])
        d["targets"] = tuple(d["targets"])
        d["hidden"] = tuple(d["hidden"])
        return MlpModel(**d)

    def prediction_columns(self, suffix: str = "_pred") -> list[Column]:
        """The network as Column expressions, one per target, named
        ``<target><suffix>``."""
        return [e.alias(t + suffix) for t, e in self.prediction_exprs().items()]

    def prediction_exprs(self) -> dict[str, Column]:
        """The network as unnamed Column expressions, by target, with the
        weights as literals."""
        def lit(values):
            return lambda i: F.lit(float(values[i]))
        outs = network_exprs(self.features, self.hidden, len(self.targets), lit(self.weights),
                             lit(self.x_mean), lit(self.x_std), lit(self.y_mean), lit(self.y_std))
        return dict(zip(self.targets, outs))

    def params_row(self) -> tuple:
        """Weights and standardisation as one value of ``PARAMS_TYPE``."""
        return ([float(v) for v in self.weights], [float(v) for v in self.x_mean], [float(v) for v in self.x_std],
                [float(v) for v in self.y_mean], [float(v) for v in self.y_std])


# One model's parameters as a struct, for scoring rows by models held in a table.
PARAMS_TYPE = StructType([StructField(name, ArrayType(DoubleType()))
                          for name in ("w", "x_mean", "x_std", "y_mean", "y_std")])


def network_exprs(features: Sequence[str], hidden: Sequence[int], n_out: int, w, x_mean, x_std, y_mean,
                  y_std) -> list[Column]:
    """A tanh network with a linear output layer as Column expressions.

    ``w`` and the standardisation arguments map an index to a Column: a
    literal for one fixed model, or an element of an array column when the
    model varies by row (joined from a table of models). The weight layout
    is that of training: per layer, the input-by-output matrix row by row,
    then the biases.
    """
    shapes = _shapes(len(features), hidden, n_out)
    h = [(F.col(f).cast("double") - x_mean(i)) / x_std(i) for i, f in enumerate(features)]
    offset = 0
    for j, (a, b) in enumerate(shapes):
        z = []
        for out in range(b):
            acc = w(offset + a * b + out)
            for inp in range(a):
                acc = acc + h[inp] * w(offset + inp * b + out)
            z.append(acc if j == len(shapes) - 1 else F.tanh(acc))
        h = z
        offset += a * b + b
    return [h[i] * y_std(i) + y_mean(i) for i in range(n_out)]


def predict_by_row_model(df: DataFrame, params: str, features: Sequence[str] = FEATURES,
                         targets: Sequence[str] = TARGETS, hidden: Sequence[int] = MlpConfig.hidden,
                         suffix: str = "_pred") -> DataFrame:
    """Add ``<target><suffix>`` predicted by the model in struct column
    ``params`` (``PARAMS_TYPE``), which may differ from row to row. The
    expression has the size of one network whatever the number of models,
    so it stays inside generated code."""
    p = F.col(params)

    def element(field):
        return lambda i: F.get(p[field], i)
    outs = network_exprs(features, hidden, len(targets), element("w"), element("x_mean"), element("x_std"),
                         element("y_mean"), element("y_std"))
    return df.select("*", *[e.alias(t + suffix) for t, e in zip(targets, outs)])


def fit_mlp_models(df: DataFrame, masks: dict[str, Column], features: Sequence[str] = FEATURES,
                   targets: Sequence[str] = TARGETS, config: MlpConfig = MlpConfig()) -> dict[str, MlpModel]:
    """Fit one network per entry of ``masks`` (a boolean Column choosing its
    training rows) in shared Spark jobs; returns the fitted models. A model
    without training rows keeps its initial weights and a NaN loss."""
    features, targets, names = tuple(features), tuple(targets), list(masks)
    values = (*features, *targets)
    data = df.select(*[F.col(c).cast("double") for c in values],
                     F.array(*[F.coalesce(m, F.lit(False)) for m in masks.values()]).alias("trains")).persist()
    moments = data.agg(*[F.array(*[F.coalesce(f(F.when(F.col("trains")[i], F.col(c))), F.lit(0.0)) for c in values])
                         .alias(f"{kind}{i}")
                         for i in range(len(names)) for kind, f in (("mean", F.avg), ("std", F.stddev_pop))]).first()
    mean = [np.array(moments[f"mean{i}"]) for i in range(len(names))]
    std = [np.array([v or 1.0 for v in moments[f"std{i}"]]) for i in range(len(names))]
    shapes = _shapes(len(features), config.hidden, len(targets))
    start = _init(shapes, np.random.default_rng(config.seed))
    searches = [_Search(start, config) for _ in names]
    active = list(range(len(names)))
    iterations = 0
    while active and iterations < config.max_iterations:
        trials = {i: searches[i].trial for i in active}

        def sums_of_batches(batches, trials=trials):
            totals = {}
            for pdf in batches:
                rows = pdf[list(values)].to_numpy(float)
                trains = np.array(pdf["trains"].tolist(), dtype=bool).reshape(len(pdf), -1)
                for i, w in trials.items():
                    z = (rows[trains[:, i]] - mean[i]) / std[i]
                    if len(z):
                        totals[i] = totals.get(i, 0) + step_sums(w, z[:, :len(features)], z[:, len(features):], shapes)
            if totals:  # a partition may lie wholly within the fold that the last unfinished model leaves out
                yield pd.DataFrame({"model": list(totals), "sums": [t.tolist() for t in totals.values()]})

        added = data.mapInPandas(sums_of_batches, "model int, sums array<double>") \
            .select("model", F.posexplode("sums")).groupBy("model", "pos").agg(F.sum("col").alias("total")).toPandas()
        iterations += 1
        found = {i: part.sort_values("pos")["total"].to_numpy() for i, part in added.groupby("model")}
        for i in active:
            if i in found:
                searches[i].take(found[i])
        active = [i for i in active if i in found and not searches[i].done]
    data.unpersist()
    n = len(features)
    return {name: MlpModel(features, targets, tuple(config.hidden), s.weights.tolist(), m[:n].tolist(), d[:n].tolist(),
                           m[n:].tolist(), d[n:].tolist(), iterations, float(s.loss) if np.isfinite(s.loss) else np.nan)
            for name, s, m, d in zip(names, searches, mean, std)}


def usable_samples(df: DataFrame, features: Sequence[str] = FEATURES, targets: Sequence[str] = TARGETS) -> DataFrame:
    """Rows with every feature and target present (NaN counts as missing)."""
    cond = F.lit(True)
    for c in (*features, *targets):
        cond = cond & F.col(c).isNotNull() & ~F.isnan(F.col(c))
    return df.where(cond)


def holdout_metrics(scored: DataFrame, targets: Sequence[str] = TARGETS, flag: str = "holdout") -> DataFrame:
    """Per target: training and holdout counts, holdout MSE and
    ``r2 = 1 - mse / var_pop`` of the target on the holdout rows.

    One aggregation pass computes every target's figures; the one result
    row is then turned into one row per target."""
    test = F.col(flag)
    aggs = [F.count_if(~test).alias("n_train"), F.count_if(test).alias("n_test")]
    for i, t in enumerate(targets):
        err = F.col(f"{t}_pred") - F.col(t)
        aggs += [F.avg(F.when(test, err * err)).alias(f"_mse{i}"), F.var_pop(F.when(test, F.col(t))).alias(f"_var{i}")]
    per_target = F.array(*[F.struct(F.lit(t).alias("target"), F.col(f"_mse{i}").alias("mse"),
                                    F.col(f"_var{i}").alias("_var")) for i, t in enumerate(targets)])
    return scored.agg(*aggs).select("n_train", "n_test", F.inline(per_target)).select(
        "target", "n_train", "n_test", "mse", (1 - F.col("mse") / F.col("_var")).alias("r2"))


def top_class(df: DataFrame, scores: str = "embedding", class_names: Sequence[str] = ("a", "b", "c", "d", "e"),
              key: str = "vec_id") -> DataFrame:
    """Winning class and its score from the first ``len(class_names)`` values
    of a score vector; the first maximum wins; NULL or short vectors give NULL."""
    k = len(class_names)
    head = F.slice(F.col(scores), 1, k).cast("array<double>")
    ok = F.col(scores).isNotNull() & (F.size(F.col(scores)) >= k)
    best = F.array_max(head)
    pos = F.array_position(head, best)
    names = F.array(*[F.lit(c) for c in class_names])
    return df.select(key, F.when(ok, F.element_at(names, pos.cast("int"))).alias("class"),
                     F.when(ok, best).alias("confidence"))
