from pagereel.cli import main

main()
