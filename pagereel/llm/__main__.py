from pagereel.llm.cli import main

main()
