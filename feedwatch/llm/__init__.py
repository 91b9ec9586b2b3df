"""Jobs that prepare documents as language-model training data.

Each module holds one operator with its own general interface; ``queries``
applies them to whole table sets. Nothing else in the package imports this
subpackage.
"""
