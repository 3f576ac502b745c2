"""Command line: run the pipeline for one run id.

    python -m recprep.cli --source <folder> --root <storage root>
        [--exports] [--run-id 2024-01-01T00-00-00] [--encoder-dir <model folder>] [--resume]

``--source`` holds the raw tables as Parquet (``games.parquet`` ...) or,
with ``--exports``, the raw export files (``games.csv``,
``games_metadata.json``, ``recommendations.csv``, ``users.csv`` and an
optional ``tag_synonyms.csv``). Any failure is logged and the process exits
with status 1; tables already written by earlier runs stay as they are.
"""

from __future__ import annotations

import argparse
import logging
import sys

from pyspark.sql import SparkSession

from recprep.operators.embedding import HashingEncoder, OnnxSentenceEncoder
from recprep.plans import pipeline
from recprep.plans.inputs import read_inputs
from recprep.plans.runs import resume_run
from recprep.sources.files import read_raw_exports
from recprep.sources.snapshots import check_run_id, new_run_id

log = logging.getLogger("recprep")


def main(argv: list[str] | None = None) -> int:
    """Parse arguments, run or resume the pipeline; return the exit status."""
    parser = argparse.ArgumentParser(prog="recprep")
    parser.add_argument("--source", required=True)
    parser.add_argument("--root", required=True)
    parser.add_argument("--exports", action="store_true", help="read CSV and JSON Lines export files")
    parser.add_argument("--run-id")
    parser.add_argument("--encoder-dir", help="folder with model.onnx and tokenizer.json")
    parser.add_argument("--hashing-encoder", action="store_true", help="use the offline hashing encoder")
    parser.add_argument("--resume", action="store_true")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s - %(levelname)s - %(message)s")
    try:
        if args.encoder_dir:
            encoder = OnnxSentenceEncoder(args.encoder_dir)
        elif args.hashing_encoder:
            encoder = HashingEncoder()
        else:
            parser.error("choose --encoder-dir or --hashing-encoder")
        run_id = check_run_id(args.run_id) if args.run_id else new_run_id()
        spark = SparkSession.builder.appName("recprep").config("spark.ui.enabled", "false").getOrCreate()
        inputs = read_raw_exports(spark, args.source) if args.exports else read_inputs(spark, args.source)
        if args.resume:
            counts = resume_run(spark, inputs, args.root, run_id, encoder)
        else:
            counts = pipeline.run_end_to_end(spark, inputs, args.root, encoder, run_id)
        for r in counts.collect():
            log.info("%s %s/%s: %d rows", r["run_id"], r["layer"], r["table_name"], r["rows"])
        return 0
    except Exception:
        log.exception("pipeline run failed")
        return 1


if __name__ == "__main__":
    sys.exit(main())
