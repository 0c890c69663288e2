"""Geocode delivered CSV files to CSV output, with an audit trail for every file and record."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, sort_array

from curbline.geocoder.geocode import validate_input
from curbline.sources.csv_files import write_csv
from curbline.sources.deliveries import Intake, accepted_records, quarantined
from curbline.sources.publishing import write_single_csv
from curbline.workspace import materialize

# Output path suffixes for the input file manifest and the quarantined entries.
FILES, REJECTED = ".files", ".rejected"


def geocode_batch(
    intake: Intake,
    geocoder: Callable[[DataFrame], DataFrame],
    output_path: str,
    single_file: bool = False,
) -> int:
    """Overwrite ``output_path`` with the geocoded records and return the quarantined entry count.

    File statuses go to ``<output_path>.files`` and quarantined entries to ``<output_path>.rejected``.
    If every file is rejected, assume the wrong input was given and raise ``ValueError`` before writing.
    """
    validate_input(intake.entries)
    (statuses,) = intake.files.agg(sort_array(collect_set("status"))).first()
    if statuses and "ok" not in statuses:
        raise ValueError(
            f"Every file is rejected ({', '.join(statuses)}); nothing was written"
        )
    entries = materialize(intake.entries)
    write_output = write_single_csv if single_file else write_csv
    write_output(geocoder(accepted_records(entries).drop("file_id")), output_path)
    write_csv(intake.files, output_path + FILES)
    write_csv(quarantined(entries), output_path + REJECTED)
    return quarantined(entries).count()
