"""Find unreferenced folders in a table set. Deleting them is left to the table set's owner."""

from pyspark.sql import SparkSession

from tillbook.storage.paths import StoragePath
from tillbook.storage.versions import Version


def find_unreferenced_folders(
    spark: SparkSession, root: str, keep: int = 1
) -> list[str]:
    """Return folders not referenced by the latest ``keep`` versions: replaced tables and output of aborted runs.

    The result includes the folders of uncommitted changes, so only act on it while no job is running.
    """
    if keep < 1:
        raise ValueError("The latest version must be kept.")
    latest = Version(spark, root)
    retained_versions = (
        Version(spark, root, number)
        for number in range(max(latest.number - keep, 0) + 1, latest.number + 1)
    )
    referenced = {
        folder
        for version in retained_versions
        for table in version.tables
        for folder in version.folders(table)
    }
    ancestors = {
        folder.rsplit("/", levels)[0] for folder in referenced for levels in (1, 2)
    }

    def find_unreferenced(parent: str) -> list[str]:
        children = {
            f"{parent}/{name}" for name in StoragePath(spark, parent).child_names()
        } - referenced
        unreferenced = [
            child
            for child in children - ancestors
            if not StoragePath(spark, child).is_file()
        ]
        return unreferenced + [
            folder
            for child in children & ancestors
            for folder in find_unreferenced(child)
        ]

    return sorted(find_unreferenced(f"{latest.root}/data"))
