"""Save and load a fitted toxicity model, so that later crawls are scored consistently and in a single scan.

The model is stored as one line of JSON. It is human-readable, and loading it executes no code.
"""

import json
from dataclasses import asdict

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from blendrank.llm.label_model import LabelModel
from blendrank.llm.toxicity import ToxicityModel
from blendrank.llm.toxicity_voters import VoterEnsemble, Voter


def save_model(spark: SparkSession, model: ToxicityModel, path: str) -> None:
    """Write the classifier, its voters and its label model to a folder, which must not already exist."""
    state = {
        "voters": [asdict(voter) for voter in model.electorate.voters],
        "learned": model.electorate.learned,
        "label_model": vars(model.label_model)
        | {"known": list(model.label_model.known.items())},
        "terms": model.terms,
        "weights": model.weights,
    }
    json_line = json.dumps(state, default=lambda array: array.tolist())
    spark.createDataFrame(pa.table({"value": [json_line]})).coalesce(1).write.text(path)


def load_model(spark: SparkSession, path: str) -> ToxicityModel:
    """Load a model written by :func:`save_model`. It produces exactly the same scores as the original."""
    state = json.loads(spark.read.text(path).first().value)
    label_state = state["label_model"]
    non_array_fields = {
        "prior": label_state.pop("prior"),
        "known": dict(label_state.pop("known")),
    }
    return ToxicityModel(
        terms=np.array(state["terms"], np.int64),
        weights=np.array(state["weights"]),
        electorate=VoterEnsemble(
            [Voter(**voter) for voter in state["voters"]], state["learned"]
        ),
        label_model=LabelModel(
            **non_array_fields,
            **{name: np.array(values) for name, values in label_state.items()}
        ),
    )
