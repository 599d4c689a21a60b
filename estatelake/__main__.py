from estatelake.cli import main

main()
