"""Session settings for object storage, the catalog and the shared folder."""

from __future__ import annotations

from tickhouse import session


def test_object_store_settings_use_given_credentials_only():
    conf = session.object_store_settings("http://store.example:9000", "key-made-up", "secret-made-up")
    assert conf["spark.hadoop.fs.s3a.endpoint"] == "http://store.example:9000"
    assert conf["spark.hadoop.fs.s3a.path.style.access"] == "true"
    assert conf["spark.hadoop.fs.s3a.connection.ssl.enabled"] == "false"
    assert conf["spark.hadoop.fs.s3a.access.key"] == "key-made-up"
    anonymous = session.object_store_settings("https://store.example")
    assert "spark.hadoop.fs.s3a.access.key" not in anonymous
    assert anonymous["spark.hadoop.fs.s3a.connection.ssl.enabled"] == "true"


def test_catalog_settings():
    conf = session.catalog_settings("s3a://warehouse/", "thrift://metastore.example:9083")
    assert conf["spark.sql.warehouse.dir"] == "s3a://warehouse/"
    assert conf["spark.hadoop.hive.metastore.uris"] == "thrift://metastore.example:9083"
    assert conf["spark.sql.catalogImplementation"] == "hive"


def test_shared_folder_comes_from_the_session(spark):
    root = session.shared_root(spark)
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    assert root == configured.rstrip("/")
    a, b = session.fresh_path(spark, "x"), session.fresh_path(spark, "x")
    assert a != b and a.startswith(root)


def test_session_defaults_keep_streaming_state_in_rocksdb():
    conf = session.ADAPTIVE_SETTINGS
    assert conf["spark.sql.adaptive.enabled"] == "true"
    assert conf["spark.sql.streaming.stateStore.providerClass"].endswith("RocksDBStateStoreProvider")


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    def __init__(self, folder=None):
        self.folder = folder

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, folder):
        self.folder = folder + "/ctx"


class _Session:
    """A stand-in for a session without a configured checkpoint folder."""

    def __init__(self, conf, folder=None):
        self.conf = _Conf(conf)
        self.sparkContext = _Context(folder)


def test_shared_folder_falls_back_without_setting():
    fake = _Session({"spark.sql.warehouse.dir": "s3a://wh/"})
    assert session.shared_root(fake) == "s3a://wh/_tickhouse_work/ctx"
    assert session.shared_root(fake) == "s3a://wh/_tickhouse_work/ctx"
    assert session.shared_root(_Session({}, "hdfs:///ckpt/abc/")) == "hdfs:///ckpt/abc"
    assert session.shared_root(_Session({"spark.checkpoint.dir": "/shared/"})) == "/shared"
