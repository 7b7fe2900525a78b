"""verdant: the data side of a classifier's life, written as Spark jobs.

Splitting and profiling tables, inferring and checking schemas, measuring skew
and drift, scaling features, training and scoring models, computing evaluation
metrics, choosing between a production model and its challenger, and
monitoring streams of inputs and late labels to decide when to retrain.

Operators are functions from DataFrames to DataFrames.  Fitted models are small
driver-side parameter sets that turn into column expressions, so scoring stays
inside whole-stage code generation.
"""

__version__ = "0.1.0"
