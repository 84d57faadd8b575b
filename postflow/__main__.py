from postflow.cli import main

main()
