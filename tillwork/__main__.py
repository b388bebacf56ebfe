from tillwork.cli import main

main()
