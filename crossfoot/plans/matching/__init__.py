"""Record matching jobs. Feeds arrive with statuses from an upstream matcher; these jobs find the
matches it missed and group related documents.
"""
