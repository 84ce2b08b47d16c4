"""The corpus jobs run where only the driver has the library."""

from __future__ import annotations

import os
import subprocess
import sys
from pathlib import Path

JOBS = """
import sys
sys.path.insert(0, sys.argv[1])  # not passed on to the workers
import corpus_pipeline
from touchline.llm import lexical_search, source_audit, subword_model, url_filter
from touchline.session import build_session

spark = build_session("local[4]", **{"spark.ui.enabled": "false", "spark.sql.shuffle.partitions": "4"})
spark.sparkContext.setCheckpointDir(sys.argv[3])
for job in (
    corpus_pipeline.run, url_filter.judge_pages, source_audit.audit_document_sources,
    subword_model.score_documents, lexical_search.search_benchmark_items,
):
    job(spark, sys.argv[2]).write.format("noop").mode("overwrite").save()
"""


def test_workers_need_no_library(data_dir, tmp_folder):
    library = str(Path(__file__).parents[2])
    elsewhere = {**os.environ, "PYTHONPATH": ""}
    done = subprocess.run(
        [sys.executable, "-c", JOBS, library, os.path.join(data_dir, "sf0.001"), tmp_folder],
        cwd=tmp_folder, env=elsewhere, capture_output=True, text=True, timeout=600,
    )
    assert done.returncode == 0, done.stderr[-3000:]
