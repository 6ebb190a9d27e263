"""Running a caller's own saved model over the tokens of every sentence."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TokenModel = Callable[[list[str]], Sequence[tuple[str, float]]]

# Models that this Python worker has loaded, by file name.
_loaded: dict[str, TokenModel] = {}


def label_tokens(tokens: DataFrame, keys: Sequence[str], model_file: str, load: Callable[[str], TokenModel]) -> DataFrame:
    """``keys + [tok_idx, token, label, score]``: what a saved model says of each token.

    ``load`` makes a function of the model's file, which gets a sentence's tokens in order and
    returns a label and a score for each.  Rows that agree in ``keys`` are a sentence.  Spark
    takes the file to every executor, under its own name, which has to differ from that of
    other models; each Python worker loads it once.
    """
    tokens.sparkSession.sparkContext.addFile(model_file)
    name = model_file.rsplit("/", 1)[-1]
    sentences = tokens.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("tok_idx", "token"))).alias("tokens"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if name not in _loaded:
            _loaded[name] = load(SparkFiles.get(name))
        for batch in batches:
            found = []
            for sentence in batch.column("tokens").to_pylist():
                said = _loaded[name]([token["token"] for token in sentence])
                if len(said) != len(sentence):
                    raise ValueError(f"the model returned {len(said)} labels for {len(sentence)} tokens")
                found.append([{**token, "label": label, "score": score} for token, (label, score) in zip(sentence, said)])
            kind = pa.list_(pa.struct([("tok_idx", pa.int32()), ("token", pa.string()), ("label", pa.string()), ("score", pa.float64())]))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(found, kind)], names=[*keys, "found"])

    schema = ", ".join(f"{key} {tokens.schema[key].dataType.simpleString()}" for key in keys)
    labelled = sentences.mapInArrow(run, f"{schema}, found array<struct<tok_idx: int, token: string, label: string, score: double>>")
    return labelled.select(*keys, F.inline("found"))
