from ordersmith.cli import main

main()
