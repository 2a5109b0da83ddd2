"""Making this package known to Spark's Python workers, which need not have it installed."""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import DataFrame

import shopstream

_shipped: set[str] = set()


def ship_package(df: DataFrame) -> None:
    """Send the package's code to the workers of the DataFrame's application, once."""
    context = df.sparkSession.sparkContext
    if context.applicationId not in _shipped:
        root = os.path.dirname(os.path.dirname(os.path.abspath(shopstream.__file__)))
        folder = os.path.realpath(tempfile.mkdtemp(prefix="shopstream-code-"))
        context.addPyFile(shutil.make_archive(os.path.join(folder, "shopstream-code"), "zip", root, "shopstream"))
        _shipped.add(context.applicationId)
