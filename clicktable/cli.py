"""Run the jobs from the command line, as ``python -m clicktable`` or through ``spark-submit``."""

import argparse
import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import SparkSession

from clicktable.functions.optimizers import OPTIMIZERS
from clicktable.jobs import log_models, preparation, raw_logs, saved_models, scoring
from clicktable.models.factorized import build_click_model
from clicktable.operators.metrics import METRICS
from clicktable.session import session_builder
from clicktable.sources.click_log import read_lines
from clicktable.sources.messages import kafka_messages, replay
from clicktable.streaming.continuous import STREAM_SETTINGS, ContinuousTraining
from clicktable.training.settings import TrainingSettings

_TRAINING_JOBS = {
    "click": (log_models.train_click_model, log_models.CLICK_SETTINGS),
    "click-sharded": (
        log_models.train_click_model_sharded,
        log_models.SHARDED_SETTINGS,
    ),
    "hybrid": (log_models.train_declared_hybrid, log_models.HYBRID_SETTINGS),
    "index-value": (log_models.train_index_value_model, log_models.HYBRID_SETTINGS),
    "cross-attention": (
        log_models.train_cross_attention_model,
        log_models.CROSS_ATTENTION_SETTINGS,
    ),
}
_SETTING_OPTIONS = {
    "epochs": {"type": int},
    "batch_size": {"type": int, "help": "rows per worker and step"},
    "workers": {"type": int, "help": "the most workers that share a merge"},
    "sync_every": {"type": int, "help": "steps between merges; 1 averages gradients"},
    "optimizer": {"choices": list(OPTIMIZERS)},
    "rate": {"type": float},
    "weight_decay": {"type": float},
    "seed": {"type": int},
    "trial_share": {
        "type": float,
        "help": "training rows on which a trial run finds how many epochs are useful",
    },
}
_LOG_HELP = "a labelled click log: a .parquet table or tab-separated text"


def _settings(
    defaults: TrainingSettings, arguments: argparse.Namespace
) -> TrainingSettings:
    overrides = {name: getattr(arguments, name) for name in _SETTING_OPTIONS}
    return replace(
        defaults,
        **{name: value for name, value in overrides.items() if value is not None},
    )


def _run_ingest(spark: SparkSession, arguments: argparse.Namespace) -> None:
    print(
        raw_logs.ingest_files(
            spark, arguments.source, arguments.out, arguments.labelled
        ).folder
    )


def _run_feature_sizes(spark: SparkSession, arguments: argparse.Namespace) -> None:
    print(
        raw_logs.build_feature_sizes(
            read_lines(spark, arguments.source), arguments.out
        ).folder
    )


def _run_export(spark: SparkSession, arguments: argparse.Namespace) -> None:
    print(
        raw_logs.export_encoded(
            read_lines(spark, arguments.source), arguments.out
        ).folder
    )


def _run_prepare(spark: SparkSession, arguments: argparse.Namespace) -> None:
    options = {
        "min_count": arguments.min_count,
        "fit_on_all": not arguments.fit_on_train,
    }
    impressions = raw_logs.load_impressions(arguments.source, arguments.out)
    print(preparation.prepare(impressions, arguments.out, **options).folder)


def _run_train(spark: SparkSession, arguments: argparse.Namespace) -> None:
    job, defaults = _TRAINING_JOBS[arguments.model]
    settings = _settings(defaults, arguments)
    options = {} if arguments.dropout is None else {"dropout": arguments.dropout}
    results = job(
        arguments.source, arguments.out, settings, resume=arguments.resume, **options
    )
    print(results.folder)


def _run_predict(spark: SparkSession, arguments: argparse.Namespace) -> None:
    print(
        log_models.predict(
            arguments.source, arguments.trained, arguments.out, arguments.labelled
        ).folder
    )


def _run_evaluate(spark: SparkSession, arguments: argparse.Namespace) -> None:
    if arguments.checkpoints:
        scoring.evaluate_checkpoint(
            arguments.source, arguments.checkpoints, arguments.out
        ).show()
    else:
        impressions = raw_logs.load_impressions(arguments.source, arguments.out)
        saved_models.evaluate(
            arguments.trained, impressions, arguments.metrics, out=arguments.out
        ).show()


def _run_train_stream(spark: SparkSession, arguments: argparse.Namespace) -> None:
    model = None if arguments.dropout is None else build_click_model(arguments.dropout)
    job = ContinuousTraining(
        spark, arguments.out, model, _settings(STREAM_SETTINGS, arguments)
    )
    if arguments.kafka:
        job.start(
            kafka_messages(spark, arguments.source, arguments.topic, job.intake_limit)
        ).awaitTermination()
    else:
        df = spark.read.parquet(arguments.source)
        job.catch_up(
            replay(
                df.filter(df.topic == arguments.topic),
                f"{arguments.out}/replay",
                job.intake_limit,
            )
        )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="clicktable", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler, description: str, source_help: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.add_argument("source", help=source_help)
        subparser.add_argument("out", help="the output folder")
        subparser.set_defaults(run=handler)
        return subparser

    ingest = add_command(
        "ingest",
        _run_ingest,
        "type raw log lines and set bad ones aside",
        "a file, folder or pattern",
    )
    ingest.add_argument(
        "--labelled",
        action=argparse.BooleanOptionalAction,
        help="default: only train.txt",
    )
    add_command(
        "feature-sizes",
        _run_feature_sizes,
        "write the feature-sizes file",
        "a folder with train.txt",
    )
    add_command(
        "export",
        _run_export,
        "write the logs as encoded text",
        "a folder with train.txt and test.txt",
    )
    prepare = add_command(
        "prepare", _run_prepare, "encode and split a log for training", _LOG_HELP
    )
    prepare.add_argument(
        "--min-count", type=int, help="let tokens seen less often share id 0"
    )
    prepare.add_argument(
        "--fit-on-train",
        action="store_true",
        help="keep the test rows out of the encoders",
    )
    evaluate = add_command(
        "evaluate",
        _run_evaluate,
        "report a saved model's quality",
        "a labelled .parquet table or text",
    )
    model_group = evaluate.add_mutually_exclusive_group(required=True)
    model_group.add_argument(
        "--trained",
        help="the output folder of any training run, to be judged on all rows",
    )
    model_group.add_argument(
        "--checkpoints",
        help="the checkpoints of a model of the log, judged on its held-out fifth",
    )
    evaluate.add_argument(
        "--metrics", nargs="+", choices=METRICS, default=saved_models.DEFAULT_METRICS
    )
    train = add_command("train", _run_train, "train a model on a log", _LOG_HELP)
    train.add_argument("--model", choices=list(_TRAINING_JOBS), default="click")
    train.add_argument(
        "--resume", action="store_true", help="go on from the latest checkpoint"
    )
    predict = add_command(
        "predict",
        _run_predict,
        "score a log with a trained model",
        "a .parquet table or text",
    )
    predict.add_argument(
        "--trained", required=True, help="the output folder of a training run"
    )
    predict.add_argument(
        "--labelled", action="store_true", help="the text's lines start with a label"
    )
    stream = add_command(
        "train-stream",
        _run_train_stream,
        "train the click model from messages",
        "a message table",
    )
    stream.add_argument("--topic", default="json")
    stream.add_argument(
        "--kafka",
        action="store_true",
        help="read the source as Kafka bootstrap servers",
    )
    for training_parser in (train, stream):
        training_parser.add_argument("--dropout", type=float)
        for name, options in _SETTING_OPTIONS.items():
            training_parser.add_argument("--" + name.replace("_", "-"), **options)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("clicktable").setLevel(logging.INFO)
    arguments.run(
        SparkSession.getActiveSession() or session_builder().getOrCreate(), arguments
    )
