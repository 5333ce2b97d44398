"""Text corpus preprocessing for language model training.

Nothing else in Shelfcast depends on this package.

==================  ==========================================================================
``warc``            write pages to web archives, and read archives with segmented records
``language``        identify languages with a convolutional network over bytes
``boilerplate``     drop the lines that a site repeats on many of its pages
``exact_dedup``     find exact duplicates by length, prefix and full hash
``jaccard_join``    find near duplicates by Jaccard similarity of word n-grams
``quotations``      turn messages that quote each other into chat transcripts
``mixing``          resample sources to target weights and shard the result
``bpe``             encode texts as byte-level BPE ids, and decode them
``token_counts``    count tokens using a unigram vocabulary
``neighbours``      run nearest-neighbour search over vectors
``queries``         one predefined job per operator
==================  ==========================================================================
"""
