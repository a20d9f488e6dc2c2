"""Java UDFs for loops over characters and postings, which Spark would run in interpreted mode as expressions.

The sources are in the ``java`` directory. Janino, the compiler bundled with Spark, compiles them on first use, so
no build step or JDK is required. Janino does not support lambdas or generics.
"""

import tempfile
import zipfile
from functools import cache
from importlib import resources
from pathlib import Path
from weakref import WeakSet

from py4j.java_gateway import JavaObject, JVMView
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import call_function

JAVA_PACKAGE = "fundtally.llm"
# In compilation order: each class may depend on those listed before it.
JAVA_CLASSES = (
    "Text",
    "EditDistance",
    "Crowd",
    "Sieve",
    "Line",
    "Queries",
    "Shard",
    "Scorer",
    "Neighbours",
)
JAR_NAME = "fundtally-llm.jar"
POSITIONS_TYPE = (
    "array<struct<bucket: long, low: int, high: int, low_end: int, high_end: int>>"
)
UDF_RETURN_TYPES = {
    "Text.Counts": "long",
    "EditDistance": "int",
    "Crowd": "array<struct<seeker: int, partner: int, distance: int>>",
    "Sieve.Pack": "binary",
    "Sieve.Deal": "array<binary>",
    "Sieve.Fill": "binary",
    "Sieve.Holds": "boolean",
    "Line.Buckets": "binary",
    "Line.Segments": POSITIONS_TYPE,
    "Line.Probes": POSITIONS_TYPE,
    "Neighbours": "array<binary>",
}

_registered_sessions: WeakSet[SparkSession] = WeakSet()


def register_java_udfs(spark: SparkSession) -> None:
    """Register the Java UDFs with a session, unless they are already registered."""
    if spark in _registered_sessions:
        return
    loader, jar_dir = _compile_java_classes(spark._jvm)
    spark.sql(f'ADD JAR "{Path(jar_dir.name, JAR_NAME).as_uri()}"')
    for udf_name, ddl in UDF_RETURN_TYPES.items():
        # registerJavaFunction requires the generic type parameters, which Janino omits.
        instance = loader.loadClass(
            f"{JAVA_PACKAGE}.{udf_name.replace('.', '$')}"
        ).newInstance()
        return_type = spark._jvm.org.apache.spark.sql.types.DataType.fromDDL(ddl)
        spark._jsparkSession.udf().register(
            _to_sql_name(udf_name), instance, return_type
        )
    _registered_sessions.add(spark)


def call_java_udf(udf_name: str, *cols: Column | str) -> Column:
    """Apply a Java UDF to ``cols``. For any session but the active one, call :func:`register_java_udfs` first."""
    register_java_udfs(SparkSession.active())
    return call_function(_to_sql_name(udf_name), *cols)


def _to_sql_name(udf_name: str) -> str:
    return f"{JAVA_PACKAGE}.{udf_name}".replace(".", "_").lower()


@cache
def _compile_java_classes(
    jvm: JVMView,
) -> tuple[JavaObject, tempfile.TemporaryDirectory]:
    """Compile the classes and return their loader and the directory of the executors' JAR, kept until process exit."""
    loader = jvm.java.lang.Thread.currentThread().getContextClassLoader()
    jar_dir = tempfile.TemporaryDirectory(prefix="fundtally-")
    with zipfile.ZipFile(Path(jar_dir.name, JAR_NAME), "w") as jar:
        for source_name in JAVA_CLASSES:
            compiler = jvm.org.codehaus.janino.SimpleCompiler()
            compiler.setParentClassLoader(loader)
            compiler.cook(
                (
                    resources.files(JAVA_PACKAGE) / "java" / f"{source_name}.java"
                ).read_text("utf-8")
            )
            for class_name, bytecode in compiler.getBytecodes().items():
                jar.writestr(f"{class_name.replace('.', '/')}.class", bytes(bytecode))
            loader = compiler.getClassLoader()
    return loader, jar_dir
