"""Session settings: persistent catalog, object storage and the shared work folder.

Jobs never create or stop the caller's session; these helpers only produce
settings and resolve where a job may write its intermediate and output data.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings that keep analytic jobs fast at any scale: adaptive execution
# re-plans joins and shuffle sizes at run time and splits skewed partitions.
ADAPTIVE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Streaming state (the newest copy of every bar) grows with the
    # data: keep it in RocksDB on local disk, checkpointed by changelog.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def object_store_settings(endpoint: str, access_key: str | None = None,
                          secret_key: str | None = None,
                          path_style: bool = True) -> dict[str, str]:
    """Hadoop s3a settings for an S3-compatible store with a custom endpoint.

    Credentials are taken from the caller; when omitted, the s3a default
    credential chain (environment, instance profile) applies.
    """
    conf = {
        "spark.hadoop.fs.s3a.endpoint": endpoint,
        "spark.hadoop.fs.s3a.path.style.access": str(path_style).lower(),
        "spark.hadoop.fs.s3a.impl": "org.apache.hadoop.fs.s3a.S3AFileSystem",
        "spark.hadoop.fs.s3a.connection.ssl.enabled":
            str(endpoint.startswith("https")).lower(),
    }
    if access_key is not None and secret_key is not None:
        conf["spark.hadoop.fs.s3a.access.key"] = access_key
        conf["spark.hadoop.fs.s3a.secret.key"] = secret_key
        conf["spark.hadoop.fs.s3a.aws.credentials.provider"] = (
            "org.apache.hadoop.fs.s3a.SimpleAWSCredentialsProvider")
    return conf


def catalog_settings(warehouse_dir: str, metastore_uri: str | None = None) -> dict[str, str]:
    """Settings for a persistent catalog whose tables outlive the session."""
    conf = {"spark.sql.warehouse.dir": warehouse_dir,
            "spark.sql.catalogImplementation": "hive"}
    if metastore_uri:
        conf["spark.hadoop.hive.metastore.uris"] = metastore_uri
    return conf


def build_session(app_name: str = "tickhouse", master: str | None = None,
                  conf: dict[str, str] | None = None,
                  hive: bool = False) -> SparkSession:
    """Open (or reuse) a session with the adaptive settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**ADAPTIVE_SETTINGS, **(conf or {})}.items():
        builder = builder.config(key, value)
    if hive:
        builder = builder.enableHiveSupport()
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job outputs.

    Uses ``spark.checkpoint.dir`` when the session was started with it, else
    the checkpoint directory already set on the context. When neither exists
    a folder under the session's warehouse directory (also a shared location
    on a cluster) is registered as the checkpoint directory."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        spark.sparkContext.setCheckpointDir(warehouse.rstrip("/") + "/_tickhouse_work")
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused location under the shared folder for one run's output."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def deal_out(df, keys):
    """Rows with equal ``keys`` together, in as many partitions as the session
    shuffles to. Without a number Spark would merge partitions by their compressed
    size, and landed bars, which repeat much, unpack to many times that."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def materialize(df, name: str):
    """Write ``df`` as Parquet to a fresh folder under the shared folder and
    read it back: the plan's lineage is cut there, a result used more than
    once is computed once, and a lost executor does not recompute it."""
    spark = df.sparkSession
    path = fresh_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
