"""Object store URIs of the form ``s3://bucket/prefix``."""

from typing import NamedTuple

from tillbook.errors import SourceError

SCHEME = "s3://"


class StoreAddress(NamedTuple):
    """A bucket and key prefix. Matching is by string prefix, so ``curated`` also matches ``curated-old/``."""

    bucket: str
    prefix: str

    @classmethod
    def parse(cls, uri: str) -> "StoreAddress":
        """Parse a URI into its bucket and prefix. The prefix may be empty, but the bucket is required."""
        bucket, _, prefix = uri.removeprefix(SCHEME).partition("/")
        if not uri.startswith(SCHEME) or not bucket:
            raise SourceError(f"{uri} is not of the form {SCHEME}bucket/prefix.")
        return cls(bucket, prefix)

    def locate(self, buckets_root: str) -> tuple[str, str]:
        """Return the folder containing all matches and the name prefix to filter its entries by."""
        folder, _, name_prefix = self.prefix.rpartition("/")
        return f"{buckets_root}{self.bucket}/{folder}", name_prefix
