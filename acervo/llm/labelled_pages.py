"""Layouts of web pages on which the main-text model is trained.

The pages are made up for training.  ``*`` before a line marks a block of the main text;
every other block is surroundings.  W stands for a sentence of filler words, w for a few.
"""

_MENU = "<nav><ul>\n<li><a href='/a'>w</a></li>\n<li><a href='/b'>w</a></li>\n<li><a href='/c'>w</a></li>\n</ul></nav>"
_FOOT = "<footer>\n<p>&copy; w <a href='/terms'>w</a></p>\n<p>W</p>\n</footer>"
_BODY = "*<h1>w</h1>\n*<p>W W W</p>\n*<h2>w</h2>\n*<p>W <a href='/x'>w</a> W</p>\n*<p>w</p>"
_TALK = "<div class='comments' id='comments'>\n<h3>w</h3>\n<div class='comment'>\n<p>W W</p>\n<p>W</p>\n</div>\n</div>"

LAYOUTS = (
    f"{_MENU}\n<div class='ad'>W</div>\n<article>\n{_BODY}\n*<blockquote>W</blockquote>\n</article>\n{_FOOT}",
    f"<header>\n<h2>w</h2>\n<p>W</p>\n</header>\n{_MENU}\n<main>\n<article>\n{_BODY}\n*<ul>\n*<li>w</li>\n*<li>W</li>\n*</ul>\n</article>\n{_TALK}\n</main>\n<aside>\n<h3>w</h3>\n<p>W W</p>\n</aside>\n{_FOOT}",
    f"<div class='header'>\n<p>w</p>\n</div>\n<div class='cookie-banner notice'>\n<p>W W</p>\n</div>\n<div id='content' class='post'>\n{_BODY}\n</div>\n<div class='sidebar related'>\n<p>W</p>\n<ul>\n<li><a href='/r'>W</a></li>\n</ul>\n</div>\n<div class='footer'>\n<p>W</p>\n</div>",
    f"{_MENU}\n<main>\n{_BODY}\n<div class='newsletter'>\n<form>\n<p>W</p>\n<label>w</label>\n</form>\n</div>\n*<p>W W</p>\n<div class='advert promo'>\n<p>W W</p>\n</div>\n*<pre>W</pre>\n</main>\n{_FOOT}",
    f"<div class='nav menu'>\n<p><a href='/m'>w</a></p>\n</div>\n<div class='article-body entry'>\n*<p>W W W W</p>\n*<p>w</p>\n*<table>\n*<tr>\n*<td>w</td>\n*<td>w</td>\n*</tr>\n*</table>\n</div>\n<section class='comments'>\n<p>W W W</p>\n<p>w</p>\n</section>",
    f"<article>\n<header>\n*<h1>w</h1>\n</header>\n*<p>W W</p>\n<aside class='share'>\n<p>w</p>\n</aside>\n*<p>W</p>\n<footer>\n<p>w</p>\n</footer>\n</article>\n<form>\n<p>W</p>\n</form>",
    f"<div class='alert'>\n<p>W</p>\n</div>\n<section class='story main'>\n*<h1>w</h1>\n*<div>W W</div>\n*<div>W</div>\n</section>\n<div role='complementary'>\n<p>W</p>\n</div>",
    f"<table>\n<tr>\n<td><a href='/a'>w</a></td>\n<td><a href='/b'>w</a></td>\n<td><a href='/c'>w</a></td>\n</tr>\n</table>\n<div>\n{_BODY}\n*<p>W W</p>\n</div>\n<div>&copy; w</div>",
    f"<div class='menu'>\n<ul>\n<li><a href='/a'>w</a></li>\n<li><a href='/b'>w</a></li>\n</ul>\n</div>\n<div class='widget'>\n<div>\n{_BODY}\n*<p>W W W</p>\n</div>\n</div>\n<div class='widget'>\n<p>W</p>\n</div>\n<p>Copyright w</p>",
    f"{_MENU}\n<article>\n{_BODY}\n*<ul>\n*<li><a href='/s'>w</a></li>\n*<li><a href='/t'>w</a> w</li>\n*<li><a href='/u'>w</a></li>\n*</ul>\n*<p>W W</p>\n</article>\n{_TALK}\n<div>All rights reserved. w</div>",
    f"<div>\n<a href='/a'>w</a> <a href='/b'>w</a> <a href='/c'>w</a>\n</div>\n<section>\n{_BODY}\n*<ol>\n*<li><a href='/s'>W</a></li>\n*<li>w</li>\n*</ol>\n*<p>W W W</p>\n</section>\n<section class='comments'>\n<p>W W</p>\n<p>W</p>\n</section>",
    f"<div class='header'>\n<h2>w</h2>\n</div>\n<div class='form'>\n{_BODY}\n*<p>W W W</p>\n*<p>W</p>\n</div>\n<div class='share'>\n<p>w</p>\n</div>\n{_FOOT}",
    f"<ul>\n<li><a href='/a'>w</a></li>\n<li><a href='/b'>w</a></li>\n<li><a href='/c'>w</a></li>\n</ul>\n<div>\n{_BODY}\n*<p>W W W</p>\n</div>\n<div>\n<p>w</p>\n<p>W</p>\n</div>",
    f"{_MENU}\n<div class='ad'>w</div>\n<article>\n*<h1>w</h1>\n*<p>w</p>\n</article>\n{_FOOT}",
)
