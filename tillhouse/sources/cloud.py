"""OAuth access to a lake in an Azure Data Lake Storage container.

Requires the `hadoop-azure` connector on the cluster. Credentials are scoped to one session and one
storage account. They are never persisted, and no storage is mounted.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field
from urllib.parse import urlsplit

from pyspark.sql import SparkSession

_SCHEMES = ("abfs", "abfss")
_CREDENTIAL_ENV_VARS = ("AZURE_TENANT_ID", "AZURE_CLIENT_ID", "AZURE_CLIENT_SECRET")


@dataclass(frozen=True)
class ClientCredentials:
    """Service principal credentials. The secret is omitted from the repr to keep it out of logs."""

    tenant_id: str
    client_id: str
    client_secret: str = field(repr=False)

    @classmethod
    def from_environment(cls) -> ClientCredentials | None:
        """Load the standard Azure SDK environment variables, or return None if any is missing."""
        values = [os.environ.get(name) for name in _CREDENTIAL_ENV_VARS]
        return cls(*values) if all(values) else None


def container_root(account: str, container: str, directory: str = "") -> str:
    """Build the lake root URI for a directory in a storage container."""
    return f"abfss://{container}@{account}.dfs.core.windows.net/{directory.strip('/')}".rstrip(
        "/"
    )


def oauth_settings(host: str, credentials: ClientCredentials) -> dict[str, str]:
    """Return connector settings for the client-credentials flow, scoped to one account's host."""
    settings = {
        "fs.azure.account.auth.type": "OAuth",
        "fs.azure.account.oauth.provider.type": (
            "org.apache.hadoop.fs.azurebfs.oauth2.ClientCredsTokenProvider"
        ),
        "fs.azure.account.oauth2.client.id": credentials.client_id,
        "fs.azure.account.oauth2.client.secret": credentials.client_secret,
        "fs.azure.account.oauth2.client.endpoint": (
            f"https://login.microsoftonline.com/{credentials.tenant_id}/oauth2/token"
        ),
    }
    return {f"{key}.{host}": value for key, value in settings.items()}


def configure_storage_auth(
    spark: SparkSession, root: str, credentials: ClientCredentials | None = None
) -> bool:
    """Configure session access to `root`, defaulting to credentials from the environment.

    Returns False and changes nothing for non-ABFS paths or missing credentials, in which case the
    cluster's identity is used. Spark redacts the secret from printed settings based on its key.
    """
    parsed_root = urlsplit(root)
    credentials = credentials or ClientCredentials.from_environment()
    if parsed_root.scheme not in _SCHEMES or credentials is None:
        return False
    for key, value in oauth_settings(parsed_root.hostname, credentials).items():
        spark.conf.set(key, value)
    return True
