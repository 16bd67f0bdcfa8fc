from clicktable.cli import main

main()
