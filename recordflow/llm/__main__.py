"""Run a corpus job from the command line: ``python -m recordflow.llm JOB DATA_DIR``."""

from recordflow.__main__ import main
from recordflow.llm import jobs

JOBS = (
    jobs.url_verdicts,
    jobs.archive_derivatives,
    jobs.page_texts,
    jobs.document_languages,
    jobs.simhash_groups,
    jobs.repeated_passages,
    jobs.nearest_vectors,
    jobs.source_mix,
    jobs.packed_pieces,
    jobs.balanced_shards,
)

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in JOBS})
