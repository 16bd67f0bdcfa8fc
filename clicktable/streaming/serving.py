"""Apply a fixed vocabulary or a saved model to a stream."""

import numpy as np
from pyspark.sql import DataFrame

from clicktable.columns import SPARSE_COLUMNS
from clicktable.models.base import Model
from clicktable.models.blocks import max_safe_input
from clicktable.models.scoring import Scorer
from clicktable.models.weights import Weights
from clicktable.operators.vocabulary import TokenEncoder, count_unknown_ids
from clicktable.sources.click_log import faulty_lines, parse_lines, valid_rows
from clicktable.streaming.decoding import (
    MessageJob,
    decode_json,
    model_rows,
    usable_up_to,
)
from clicktable.streaming.job import AppendTable, StreamJob, cached


class TokenEncodingSink(StreamJob):
    """Encodes raw log lines as vocabulary IDs and appends them to ``encoded``. Malformed lines go to ``quarantine``."""

    def __init__(self, vocabulary: DataFrame, out: str):
        super().__init__(vocabulary.sparkSession, out)
        self._encoder = TokenEncoder(vocabulary, SPARSE_COLUMNS).keep_ready()
        self.encoded = AppendTable(
            self.folder / "encoded", "line_id bigint, ids array<bigint>, n_unknown int"
        )
        self.quarantine = AppendTable(
            self.folder / "quarantine",
            "line_id bigint, file_name string, reason string, raw_line string",
        )

    def transform(self, stream):
        return parse_lines(self.balance(stream, "line_id"))

    def process(self, batch_df, batch_id):
        with cached(batch_df):
            encoded_df = self._encoder.encode(
                valid_rows(batch_df).select("line_id", *SPARSE_COLUMNS), "line_id"
            )
            encoded_df = encoded_df.withColumn("n_unknown", count_unknown_ids("ids"))
            self.append_all(
                batch_id,
                {self.encoded: encoded_df, self.quarantine: faulty_lines(batch_df)},
            )


class MessageScoringSink(MessageJob):
    """Scores each valid JSON message with a single-task model and appends the prediction to ``scores``.

    Messages with values that would cause numeric overflow in the model are quarantined.
    """

    def __init__(self, model: Model, weights: Weights, out: str):
        super().__init__(weights.embeddings.sparkSession, out)
        self._scorer = Scorer(model, weights).keep_ready()
        self.scores = AppendTable(
            self.folder / "scores", "message_id bigint, label int, p double"
        )

    def decode(self, messages):
        return usable_up_to(decode_json(messages), max_safe_input(np.float64))

    def handle(self, valid_df, batch_id):
        self.scores.append(
            batch_id, self._scorer.score(model_rows(valid_df), "message_id", ["label"])
        )
