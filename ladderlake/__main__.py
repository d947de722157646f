from ladderlake.cli import main

main()
