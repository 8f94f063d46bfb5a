from titlemill.cli import main
from titlemill.llm.jobs import JOBS

main(jobs=JOBS)
