from ashgrove.cli import main

main()
