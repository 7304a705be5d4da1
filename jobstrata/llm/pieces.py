"""SentencePiece encoding with sampled segmentations (subword regularisation: Kudo, ACL 2018), and decoding.

Forward filtering and backward sampling give exact samples over all segmentations of a text. Sampling is seeded by
the row's key, so reruns and task retries produce the same pieces. Use a different seed for each epoch.
"""

import math
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobstrata.llm.batches import Columns, with_kernel_columns
from jobstrata.llm.lattice import PieceModel
from jobstrata.llm.vocabularies import read_vocabulary


def encode_pieces(
    docs: DataFrame,
    model_file: str,
    alpha: float = 0.5,
    seed: int = 0,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add or replace `piece_ids`: a sampled segmentation of the full text, which `decode_pieces` restores exactly.

    With `alpha` 0 all segmentations are equally likely; larger values increasingly favour the most probable one.
    Texts are not normalised, and no BOS or EOS token is added. Null text gives null and empty text an empty list.
    Rows with the same key and text get the same pieces, even if the key is null. Empty input gives empty output.
    """
    if not 0 <= alpha < math.inf:
        raise ValueError("alpha must be finite and not negative")
    get_model = _broadcast_model(docs.sparkSession, model_file)

    def encode(texts: pa.Array, seeds: pa.Array) -> Columns:
        return [get_model().sample(texts, seeds.to_numpy().view(np.uint64), alpha)]

    return with_kernel_columns(
        docs, encode, "piece_ids array<int>", text, F.xxhash64(F.lit(seed), key)
    )


def decode_pieces(
    df: DataFrame, model_file: str, pieces: str = "piece_ids"
) -> DataFrame:
    """Add or replace `decoded`: the text decoded from a list of piece IDs.

    The result is null if the list is null or contains a null or out-of-range ID. Control pieces decode to the empty
    string, and byte pieces that are not valid UTF-8 become U+FFFD.
    """
    get_model = _broadcast_model(df.sparkSession, model_file)
    return with_kernel_columns(
        df, lambda sequences: [get_model().decode(sequences)], "decoded string", pieces
    )


def _broadcast_model(spark: SparkSession, model_file: str) -> Callable[[], PieceModel]:
    """Validate the model on the driver, broadcast it, and return a loader that builds it once per worker process."""
    content = read_vocabulary(model_file)
    _load_model(content)
    broadcast = spark.sparkContext.broadcast(content)
    return lambda: _load_model(broadcast.value)


@lru_cache(maxsize=1)
def _load_model(content: bytes) -> PieceModel:
    return PieceModel(content)
