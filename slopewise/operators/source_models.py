"""Versioned per-source models: lookup, scoring and incremental training."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_repeat, col, concat, expr, lit, when

from slopewise.functions import all_finite, is_finite, is_vector
from slopewise.operators.groups import resume_group_training
from slopewise.operators.scoring import with_prediction
from slopewise.optimizers import Momentum
from slopewise.plans.joins import as_of_join, lookup_join
from slopewise.sources.examples import Examples, Screening


def screen_states(states_df: DataFrame, width: int) -> Screening:
    """Build the validation check that each saved state's ``weights`` has exactly ``width`` finite values."""
    return Screening(states_df, {"bad_weights": is_vector("weights", width)})


def build_momentum_state(width: int) -> Column:
    """Concatenate ``weights`` and ``velocity``, substituting zeros for an invalid velocity."""
    zeros = array_repeat(lit(0.0), width)
    return concat(
        "weights", when(is_vector("velocity", width), col("velocity")).otherwise(zeros)
    )


@dataclass(frozen=True, eq=False)
class SourceModels:
    """Saved model ``versions`` over the ``features`` columns, with any number of versions per source.

    Each version has ``model_id``, ``source_id``, ``saved_at``, ``weights`` and ``velocity``. Versions
    with invalid weights are ignored, so they never supersede an older one. The current version is
    the latest valid one, with ties broken by the highest ``model_id``.
    """

    versions: DataFrame
    features: Sequence[str]

    @cached_property
    def screening(self) -> Screening:
        return screen_states(self.versions, len(self.features))

    @cached_property
    def sound(self) -> DataFrame:
        """The versions with valid weights."""
        return self.versions.where(self.screening.is_usable)

    def current(self, *columns: str) -> DataFrame:
        """Return ``source_id`` and the given columns of each source's current version."""
        latest = expr(
            f"max_by(struct({', '.join(columns)}), struct(saved_at, model_id)) AS latest"
        )
        return (
            self.sound.groupBy("source_id").agg(latest).select("source_id", "latest.*")
        )

    def score(
        self, df: DataFrame, label: str | None = None, how: str = "left"
    ) -> DataFrame:
        """Add ``model_id``, ``prediction`` and, if ``label`` is given, ``residual`` using each source's current model.

        Rows without a matching model get nulls, or are dropped if ``how`` is ``'inner'``.
        """
        return self._scored(self._with_current(df, how, "model_id", "weights"), label)

    def score_as_of(
        self, df: DataFrame, timestamp_col: str, label: str | None = None
    ) -> DataFrame:
        """Like ``score``, but use the version that was current as of each row's ``timestamp_col``."""
        versions_df = self.sound.select("source_id", "saved_at", "model_id", "weights")
        joined_df = as_of_join(
            df,
            versions_df,
            "source_id",
            timestamp_col,
            ["saved_at", "model_id"],
            self._version_size,
        )
        return self._scored(
            joined_df.select("*", "version.model_id", "version.weights").drop(
                "version"
            ),
            label,
        )

    def refreshed(
        self, examples: Examples, optimizer: Momentum, timestamp_col: str = "loaded_at"
    ) -> DataFrame:
        """Train each source's model on the examples loaded since it was saved, in load order.

        Returns one row per source with a model or new examples, with the version columns plus
        ``n_new`` and ``outcome`` (inserted, updated or unchanged). ``model_id`` identifies the version
        that training started from. Weights and velocity are null if training diverged.
        """
        width = len(self.features)
        joined_df = self._with_current(
            examples.rows_to_spread.where("source_id IS NOT NULL"), "left", "saved_at"
        )
        new_examples = examples.with_rows(
            joined_df.where(f"saved_at IS NULL OR `{timestamp_col}` > saved_at")
        )
        models_df = self.current("model_id", "saved_at", "weights", "velocity").select(
            "source_id",
            "model_id",
            "saved_at",
            build_momentum_state(width).alias("state"),
        )
        trained_df = resume_group_training(
            new_examples.ordered_by(timestamp_col),
            "source_id",
            optimizer,
            models_df,
            last=[timestamp_col],
        )
        return trained_df.withColumn(
            "state", when(all_finite("state"), col("state"))
        ).selectExpr(
            "model_id",
            "source_id",
            f"coalesce(`{timestamp_col}`, saved_at) AS saved_at",
            f"slice(state, 1, {width}) AS weights",
            f"slice(state, {width + 1}, {width}) AS velocity",
            "n_rows AS n_new",
            "if(saved_at IS NULL, 'inserted', if(n_rows = 0, 'unchanged', 'updated')) AS outcome",
        )

    @property
    def _version_size(self) -> int:
        """The number of values in a version row, excluding its velocity."""
        return len(self.features) + 3

    def _with_current(self, df: DataFrame, how: str, *columns: str) -> DataFrame:
        models_df = self.current(*columns)
        return lookup_join(
            df,
            models_df,
            ["source_id"],
            how,
            self.screening.n_input,
            self._version_size,
        )

    def _scored(self, df: DataFrame, label: str | None) -> DataFrame:
        has_valid_features = reduce(operator.and_, map(is_finite, self.features))
        dot_product_sql = " + ".join(
            f"`{name}` * get(weights, {j})" for j, name in enumerate(self.features)
        )
        return with_prediction(
            df, when(has_valid_features, expr(dot_product_sql)), label
        ).drop("weights")
