"""Logistic regression that returns the fitted model as a column expression.

Rows with identical features are first aggregated into weighted rows. MLlib iterates over these, and
their count levels off as the data grow. Scoring needs neither feature vectors nor a join.
"""

import logging
from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, exp, lit

from tiffin.sources.scratch import Scratch

log = logging.getLogger(__name__)


def fit_probability(
    df: DataFrame,
    target_col: str,
    feature_cols: Sequence[str],
    max_iterations: int = 50,
) -> Column:
    """Fit a boolean target on discrete features by maximum likelihood and return its predicted probability.

    Under perfect separation there is no optimal fit, so the last iteration is used and a warning is logged.
    """
    regression = GeneralizedLinearRegression(
        family="binomial", weightCol="weight", tol=1e-9, maxIter=max_iterations
    )
    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
    with Scratch(df.sparkSession) as scratch:
        weighted_df = df.groupBy(*feature_cols).agg(
            count("*").alias("weight"), avg(col(target_col).cast("int")).alias("label")
        )
        model = regression.fit(assembler.transform(scratch.keep(weighted_df)))
    if model.summary.numIterations >= max_iterations:
        log.warning(
            "the fit of %s had not settled after %d steps", target_col, max_iterations
        )
    terms = [
        col(name) * float(coefficient)
        for name, coefficient in zip(feature_cols, model.coefficients)
    ]
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))
