"""Make this package importable in the Python workers of a Spark application.

Grouped-map operators run library functions inside Python workers. When the
package is installed on every executor nothing needs doing; otherwise a zip
of the package is added to the SparkContext once, which Spark distributes to
each executor and puts on the workers' path.
"""

from __future__ import annotations

import os
import tempfile
import threading
import zipfile

from pyspark.sql import SparkSession

_lock = threading.Lock()
_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _shipped:
        return
    with _lock:
        if app in _shipped:
            return
        if sc.getConf().get("spark.spendscope.installed", "false") == "true":
            _shipped.add(app)
            return
        package_dir = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
        root = os.path.dirname(package_dir)
        out = tempfile.mkdtemp(prefix="spendscope-py-")
        archive = os.path.join(out, "spendscope.zip")
        with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
            for folder, _, files in os.walk(package_dir):
                if "__pycache__" in folder:
                    continue
                for name in files:
                    if name.endswith(".py") or name.endswith(".sql"):
                        path = os.path.join(folder, name)
                        zf.write(path, os.path.relpath(path, root))
        sc.addPyFile(archive)
        _shipped.add(app)
