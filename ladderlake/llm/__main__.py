from ladderlake.llm.cli import main

main()
