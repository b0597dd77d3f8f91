"""Graph metrics computed over many undirected graphs at once, one graph per session.

Vertices are ``(session, pid)`` rows. Edges are ``(session, u, v, copies)`` rows with ``u`` ordered
before ``v``, where ``copies`` is the number of parallel edges.
"""
