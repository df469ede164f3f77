SELECT qid, qname, question, force_resp, type, selector FROM codebook
