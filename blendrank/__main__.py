from blendrank.cli import main

main()
