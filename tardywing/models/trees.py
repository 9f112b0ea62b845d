"""Tree ensembles on the delay model's three features, fitted to weighted distinct examples."""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    RandomForestClassifier,
)
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tardywing.functions.delays import LATE, ON_TIME
from tardywing.models.features import FEATURES, NoTrainingRowsError, three_class_target
from tardywing.operators.sampling import SEED
from tardywing.operators.tally import COPIES_COLUMN
from tardywing.session import run_concurrently

# Enough bins for a candidate split at every minute where the delays are dense.
_BINS = 128


def fit_forest(
    examples: DataFrame, trees: int = 10, depth: int = 8, seed: int = SEED
) -> PipelineModel:
    """Fit a three-class random forest whose trees differ only through feature subsampling.

    Bootstrapping is disabled because MLlib would sample all copies of a weighted example as a unit.
    Every tree is therefore trained on every row.
    """
    assembler, assembled = _assemble_features(examples)
    forest = RandomForestClassifier(
        weightCol=COPIES_COLUMN,
        numTrees=trees,
        maxDepth=depth,
        maxBins=_BINS,
        bootstrap=False,
        seed=seed,
    )
    return PipelineModel(
        [
            assembler,
            forest.fit(
                assembled.select("features", three_class_target(), COPIES_COLUMN)
            ),
        ]
    )


def fit_boosted(
    examples: DataFrame,
    trees: int = 5,
    depth: int = 5,
    learning_rate: float = 0.5,
    seed: int = SEED,
) -> PipelineModel:
    """Fit gradient-boosted trees for the three classes.

    MLlib's GBTs support only binary classification. The classes are ordinal, so two models suffice: one
    predicts on time or later, the other predicts late, and their predictions sum to the class index.
    """
    assembler, assembled = _assemble_features(examples)

    def fit_binary_model(threshold: int) -> GBTClassificationModel:
        booster = GBTClassifier(
            weightCol=COPIES_COLUMN,
            maxIter=trees,
            maxDepth=depth,
            stepSize=learning_rate,
            maxBins=_BINS,
            seed=seed,
        )
        model = booster.fit(
            assembled.withColumn("label", (F.col("target") >= threshold).cast("double"))
        )
        return (
            model.setPredictionCol(f"reaches_{threshold}")
            .setRawPredictionCol("")
            .setProbabilityCol("")
        )

    binary_models = run_concurrently(
        examples.sparkSession, fit_binary_model, (ON_TIME, LATE)
    )
    combiner = SQLTransformer(
        statement=f"SELECT *, reaches_{ON_TIME} + reaches_{LATE} AS prediction FROM __THIS__"
    )
    return PipelineModel([assembler, *binary_models, combiner])


def with_tree_prediction(df: DataFrame, model: PipelineModel) -> DataFrame:
    """Add ``prediction``, the class index predicted by a random forest or boosted model."""
    return model.transform(df).select(*df.columns, F.col("prediction").cast("int"))


def _assemble_features(examples: DataFrame) -> tuple[VectorAssembler, DataFrame]:
    if examples.isEmpty():
        raise NoTrainingRowsError("there are no training rows")
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    return assembler, assembler.transform(examples)
