"""Distribution of this package to executors, so that Python workers can import it."""

import io
import weakref
import zipfile
from pathlib import Path

from pyspark import SparkContext
from pyspark.sql import SparkSession

from claimtrail.sources.storage import write_application_file

_PACKAGE = Path(__file__).parent
_SHIPPED_CONTEXTS: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Zip the package's modules and ship them to the executors, once per application.

    Does nothing if the package was loaded from an archive, since ``--py-files`` has already distributed it.
    """
    sc = spark.sparkContext
    if sc in _SHIPPED_CONTEXTS or not _PACKAGE.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(_PACKAGE.rglob("*.py")):
            archive.writestr(
                module.relative_to(_PACKAGE.parent).as_posix(), module.read_bytes()
            )
    sc.addPyFile(
        write_application_file(spark, "claimtrail-modules.zip", buffer.getvalue())
    )
    _SHIPPED_CONTEXTS.add(sc)
