"""Least-squares linear models, trained by gradient descent on Spark tables."""

import sys

from pyspark import cloudpickle

from slopewise.errors import DivergedError, NoExamplesError
from slopewise.model import Fit, Model
from slopewise.operators.averaging import fit_averaged, fit_in_ranges
from slopewise.operators.convergence import learn
from slopewise.operators.groups import fit_groups
from slopewise.operators.promotion import challenge_models
from slopewise.operators.scoring import predict
from slopewise.operators.source_models import SourceModels
from slopewise.operators.sparse import fit_categories
from slopewise.operators.study import run_study, train
from slopewise.operators.training import Trainer, fit_own_blocks
from slopewise.optimizers import (
    Adagrad,
    Batch,
    BlockBatch,
    MiniBatch,
    Momentum,
    Normalized,
    Sgd,
)
from slopewise.sinks import OutputFolder, load_model, save_fits
from slopewise.sources import (
    Examples,
    from_columns,
    from_keyed_rdd,
    from_lines,
    from_pair_rdd,
    from_pairs,
    from_records,
    linear_table,
)

# Pickle task code by value so executors need NumPy and Arrow installed, but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = [
    "Adagrad",
    "Batch",
    "BlockBatch",
    "DivergedError",
    "Examples",
    "Fit",
    "MiniBatch",
    "Model",
    "Momentum",
    "NoExamplesError",
    "Normalized",
    "OutputFolder",
    "Sgd",
    "SourceModels",
    "Trainer",
    "challenge_models",
    "fit_averaged",
    "fit_categories",
    "fit_groups",
    "fit_in_ranges",
    "fit_own_blocks",
    "from_columns",
    "from_keyed_rdd",
    "from_lines",
    "from_pair_rdd",
    "from_pairs",
    "from_records",
    "learn",
    "linear_table",
    "load_model",
    "predict",
    "run_study",
    "save_fits",
    "train",
]
