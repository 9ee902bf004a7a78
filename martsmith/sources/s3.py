"""Access to S3-compatible object stores through Hadoop's S3A connector.

Any table root or output root may be an ``s3a://bucket/prefix`` URI once the
session carries these options.  Credentials default to Hadoop's provider
chain (environment, instance profile, web identity); explicit keys are
optional and never read from the environment here.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULT_PROVIDERS = (
    "org.apache.hadoop.fs.s3a.SimpleAWSCredentialsProvider,"
    "com.amazonaws.auth.EnvironmentVariableCredentialsProvider,"
    "org.apache.hadoop.fs.s3a.auth.IAMInstanceCredentialsProvider"
)


def s3_options(
    endpoint: str | None = None,
    region: str | None = None,
    access_key: str | None = None,
    secret_key: str | None = None,
    path_style: bool = True,
    commit_in_place: bool = False,
) -> dict[str, str]:
    """Session options for an S3-compatible endpoint.

    Returns ``spark.hadoop.fs.s3a.*`` settings to pass to
    ``SparkSession.builder.config`` (or ``spark-submit --conf``).  The
    ``hadoop-aws`` jar matching the cluster's Hadoop version must be on the
    classpath.

    ``commit_in_place`` makes Parquet writes finish without renames, which copy
    every file on such a store.  It needs the ``spark-hadoop-cloud`` jar as well,
    and suits sessions that write marts: Spark refuses it for writes that replace
    single partitions, as the streams and keyed merges do.
    """
    if (access_key is None) != (secret_key is None):
        raise ValueError("give both access_key and secret_key, or neither")
    opts = {
        "spark.hadoop.fs.s3a.impl": "org.apache.hadoop.fs.s3a.S3AFileSystem",
        "spark.hadoop.fs.s3a.path.style.access": str(path_style).lower(),
        "spark.hadoop.fs.s3a.aws.credentials.provider": DEFAULT_PROVIDERS,
    }
    if commit_in_place:
        opts |= {
            "spark.hadoop.fs.s3a.committer.name": "magic",
            "spark.hadoop.fs.s3a.committer.magic.enabled": "true",
            "spark.sql.sources.commitProtocolClass": "org.apache.spark.internal.io.cloud.PathOutputCommitProtocol",
            "spark.sql.parquet.output.committer.class": "org.apache.spark.internal.io.cloud.BindingParquetOutputCommitter",
        }
    if endpoint:
        opts["spark.hadoop.fs.s3a.endpoint"] = endpoint
    if region:
        opts["spark.hadoop.fs.s3a.endpoint.region"] = region
    if access_key is not None:
        opts["spark.hadoop.fs.s3a.access.key"] = access_key
        opts["spark.hadoop.fs.s3a.secret.key"] = secret_key
    return opts


def apply_s3_options(builder: SparkSession.Builder, **kwargs) -> SparkSession.Builder:
    """Add :func:`s3_options` to a session builder."""
    for key, value in s3_options(**kwargs).items():
        builder = builder.config(key, value)
    return builder
