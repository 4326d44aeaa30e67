from slopewise.cli import main
from slopewise.llm import jobs

main(modules=[jobs])
