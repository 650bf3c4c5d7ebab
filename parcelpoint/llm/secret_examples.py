"""Labelled findings that teach the forest what stands in for a secret in sample code and configuration.

All values are made up: the secrets are digests of small numbers.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

NAMES = ["password", "db_passwd", "API_KEY", "client_secret", "authToken", "credentials"]
ASSIGNMENTS = [(' = "', '"\n'), (": '", "',\n"), ('": "', '"}'), ("=", "\n")]
#: What people write where a secret belongs, and code that only fetches one.
STAND_INS = [
    "changeme", "change-me", "CHANGE_ME", "changeit", "replace_me", "replace-with-your-key", "insert_token_here",
    "your-password", "<your-password>", "<password>", "<secret>", "[your key here]", "YOUR_API_KEY", "your_token_here",
    "my-secret-key", "mypassword", "enter your password", "example", "example-secret", "sample_token", "dummy",
    "dummy-key", "test", "testpassword", "test_secret", "placeholder", "default", "redacted", "[REDACTED]", "hidden",
    "todo", "TODO: set me", "xxxx", "xxxxxxxxxxxxxxxx", "XXXX-XXXX", "****", "********", "...", "password", "secret", "token", "string",
    "${DB_PASSWORD}", "$SECRET", "$(cat", "{{ secret }}", "{password}", "%(password)s", "%s", "%PASSWORD%", "<%=", "<TOKEN>",
    "os.environ[", "os.environ.get(", "os.getenv(", "process.env.API_KEY", "getpass()", "getpass.getpass(", "input(",
    "get_secret(", "settings.SECRET_KEY", "config.password", "config[", "self.password", "args.token", "request.form[", "vault.read(",
]


def _made_up_secrets(number: int) -> Iterator[str]:
    """Values as passwords and keys look: of any length, of one kind of character or several, some around a telling word."""
    for i in range(number):
        digest = hashlib.sha256(str(i).encode())
        mixed, size = base64.b64encode(digest.digest()).decode(), 1 + digest.digest()[0] % 40
        letters = "".join(c for c in mixed.lower() if c.isalpha())
        numbers = str(int(digest.hexdigest(), 16))
        symbols = "".join(c + "!@#$.-_&"[ord(c) % 8] * (ord(c) % 3 == 0) for c in mixed)
        yield (mixed, letters, numbers, symbols, digest.hexdigest(), "key" + mixed)[i % 6][: size + 3 * (i % 6 == 5) * 4]


def labelled_examples(spark: SparkSession) -> DataFrame:
    """Findings with `found`, `before`, `after` and `label`: as many secrets as stand-ins for them."""
    places = [(f"{name}{left}", right) for name in NAMES for left, right in ASSIGNMENTS]
    rows = [(value, *place, 0.0) for value in STAND_INS for place in places]
    rows += [(value, *places[i // 6 % len(places)], 1.0) for i, value in enumerate(_made_up_secrets(len(rows)))]
    return spark.createDataFrame(rows, "found string, before string, after string, label double")
