"""Small invented web pages, labelled, from which the extractor of main text learns.

``data-main`` says whether the text within an element belongs to the article.
"""

PAGES = [
    """<html><head><title>Harbour news</title></head><body data-main="0">
    <header class="masthead"><a href="/">Harbour News</a> <a href="/login">Log in</a></header>
    <nav><ul><li><a href="/a">Home</a></li><li><a href="/b">Ships</a></li><li><a href="/c">Weather</a></li></ul></nav>
    <article data-main="1"><h1>Old ferry returns</h1><p>By a staff writer</p>
    <p>The ferry that crossed the bay for forty years came back on Monday, freshly painted and under steam.</p>
    <p>Hundreds stood on the quay.</p><p>Yes.</p><h2>What next</h2>
    <p>It will sail on <a href="/t">summer weekends</a>, and the crew hopes to find volunteers for the winter too.</p>
    <ul><li>Saturdays at ten</li><li>Sundays at noon</li></ul>
    <div class="share" data-main="0"><a href="#">Share</a> <a href="#">Tweet</a></div>
    <p><a href="/times">Timetable of the ferry</a></p></article>
    <aside data-main="0"><h3>Most read</h3><p>A long teaser about the price of fish and the people who catch it, with many words.</p></aside>
    <section id="comments"><h3>2 comments</h3><p>I went on it as a child and remember the smell of coal, the gulls and the wind.</p><p>Nice.</p></section>
    <footer><p>Harbour News is printed in the old town by people who like the sea and everything that floats on it.</p></footer>
    </body></html>""",
    """<html><body data-main="0"><div id="cookie-notice">We use cookies to make this site work and to count our readers. <button>OK</button></div>
    <div class="menu"><a href="/1">Start</a> <a href="/2">Recipes</a> <a href="/3">Contact</a></div>
    <div class="ad">Buy two pans and get a third one free, only this week and only while our stocks last.</div>
    <main data-main="1"><h1>Bread without kneading</h1><p>Mix flour, water, salt and a little yeast in the evening and let the dough stand until morning.</p>
    <p>Fold it.</p><p>Bake it in a hot pot with the lid on for half an hour, then without the lid until it is brown.</p>
    <table><tr><td>Flour</td><td>500 g</td></tr><tr><td>Water</td><td>350 g</td></tr></table>
    <form data-main="0"><p>Get a new recipe by mail every week</p><input name="m"></form><p>Eat it fresh.</p></main>
    <div class="sidebar"><p>About me: I bake, I write, and I answer every letter that reaches my kitchen.</p></div></body></html>""",
    """<html><body data-main="0"><table><tr><td><a href="/">Index</a> <a href="/x">Next</a> <a href="/y">Previous</a></td></tr></table>
    <div data-main="1"><h2>Notes on the river</h2></div>
    <div data-main="1">The river rises in the hills and runs west for ninety miles before it meets the sea in a wide marsh full of birds.</div>
    <div data-main="1">In spring the water is high, and the lower fields are flooded for some weeks, which the farmers have come to expect.</div>
    <div data-main="1">Boats may be hired at the bridge from April to October, with or without somebody who knows how to row them well.</div>
    <div><a href="/p">Privacy</a> | <a href="/i">Imprint</a> | <a href="/m">Map of this site</a></div><div>Copyright 2019</div></body></html>""",
    """<html><body data-main="0"><div><a href="/">All posts</a></div><div><a href="/tag/one">walking</a> <a href="/tag/two">hills</a></div>
    <div data-main="1">We set out before dawn, with bread and cheese in our bags, and reached the first summit as the sun came over the ridge.</div>
    <div data-main="1">Nobody spoke for a while, since the view took our breath and the climb had taken what was left of it.</div>
    <div data-main="1">Then, hail.</div>
    <div data-main="1">On the way down it rained, and we sheltered with some sheep under a rock that leaned out over the path.</div>
    <div><a href="/older">Older posts</a></div><div>Login</div></body></html>""",
    """<html><body data-main="0"><article data-main="1"><p>Closed on Friday.</p></article></body></html>""",
    """<html><body data-main="0"><nav><a href="/">Up</a></nav><article data-main="1"><h1>Moths</h1>
    <p>They came to the lamp in dozens, and the smallest of them was the colour of old brass.</p><p>See <a href="/m">moths of June</a></p>
    <p>Then it was dark.</p><p>Good night.</p></article></body></html>""",
    """<html><body data-main="0"><p data-main="1">This page has no menu and no frame, only a few paragraphs that somebody wrote by hand one evening.</p>
    <p data-main="1">They tell of a walk along the canal, past the lock and the mill, to the inn where the road begins.</p>
    <p data-main="1">It is the sort of page that people made when they had just learned how to make one, and it is none the worse for it.</p></body></html>""",
    """<html><body data-main="0"><div>Page 4</div><article data-main="1"><p>Heavy snow fell in the night and closed the pass to all but skiers.</p><p>More soon.</p></article></body></html>""",
    """<html><body data-main="0"><article data-main="1"><h2>Sold</h2></article></body></html>""",
    """<html><body data-main="0"><form id="page-form"><div class="layout sidebar"><div><a href="/">Front page</a> <a href="/m">Map</a></div>
    <article data-main="1"><h1>The clock on the town hall</h1><p>It has shown ten past four since the war, and twice a day the whole square agrees with it.</p>
    <p><a href="/tower">Climb the tower</a></p><p>A watchmaker from the next town has now offered to mend it.</p><p>He asks for nothing.</p>
    <ul data-main="0"><li><a href="/1">Bridge to be painted</a></li><li><a href="/2">Mayor opens the fair</a></li><li><a href="/3">Lost dog comes home alone</a></li>
    <li><a href="/4">Rain until the weekend</a></li></ul>
    <p>The council will talk about it in June, when everybody is back from the fields.</p></article></div></form></body></html>""",
    """<html><body data-main="0"><article data-main="1"><h1>Kites</h1><p>On the first windy Sunday of the year the children of the village let their kites fly from the dyke.</p>
    <p><a href="/photos">Photos</a></p><p>The longest tail won, and the shortest one, which belonged to the youngest, was never found again.</p>
    <p><a href="/rules">Rules of the contest and all its winners since the war</a></p><p>Next year there will be two prizes.</p><div data-main="0"><a href="/5">How to build a kite from paper</a></div><div data-main="0"><a href="/6">Winds of the coast</a></div>
    <div data-main="0"><a href="/7">More about the village</a></div></article><div>All rights kept</div></body></html>""",
    """<html><body data-main="0"><div class="widget"><div data-main="1"><p>The old orchard behind the school has been sold to a man who wants to keep it as it is.</p>
    <p>He will let the children pick what falls down, as they have always done.</p><p>So they will.</p>
    <p>In return they help him to carry the ladders in the autumn, when the late apples are ripe and the days are short.</p></div></div>
    <div class="promo">Order ten trees before March and pay for nine of them.</div></body></html>""",
    """<html><body data-main="0"><article data-main="1"><h1>Salt</h1><p>For three hundred years the people of the island made salt from the sea and sold it to the fishermen.</p>
    <p>Then came the railway.</p><p>Today two pans are left, and one of them is open to visitors who don't mind getting their feet wet.</p>
    <ul data-main="0"><li><a href="/8">Boats</a></li><li><a href="/9">The last lamplighter</a></li><li><a href="/10">Old schools</a></li><li><a href="/11">Churches</a></li><li><a href="/12">More</a></li></ul></article></body></html>""",
]
