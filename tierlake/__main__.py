"""Entry point for ``python -m tierlake`` and ``spark-submit``."""

import sys

from pyspark.sql import SparkSession

from tierlake.cli import main
from tierlake.session import stop_session

status = main()
if session := SparkSession.getActiveSession():
    stop_session(session)
sys.exit(status)
